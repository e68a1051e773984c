WITH moments AS (
    SELECT contract_id, arrived_at, count(*) AS writes, count(*) FILTER (is_deleted) AS deletes,
           epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY contract_id ORDER BY arrived_at) AS pause
    FROM topic_writes
    GROUP BY contract_id, arrived_at
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY contract_id ORDER BY arrived_at) AS burst
    FROM moments
)
SELECT contract_id, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       sum(writes)::BIGINT AS writes, sum(deletes)::BIGINT AS deletes
FROM numbered
GROUP BY contract_id, burst
