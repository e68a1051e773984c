WITH writes AS (
    SELECT arrival_day, arrived_at, topic_partition, topic_offset, contract_id, position_rank,
           log_domain, server_id, epoch_seconds, event_type, payload_rank, count(*) AS copies
    FROM topic_writes
    GROUP BY ALL
), judged AS (
    SELECT arrival_day, copies,
           row_number() OVER (
               PARTITION BY contract_id, position_rank, log_domain, server_id, epoch_seconds, event_type, payload_rank
               ORDER BY arrived_at, topic_partition, topic_offset) > 1 AS is_resent,
           position_rank < max(position_rank) OVER (
               PARTITION BY contract_id ORDER BY arrived_at, topic_partition, topic_offset) AS is_overtaken
    FROM writes
)
SELECT arrival_day, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       count(*) FILTER (is_resent) AS resent, count(*) FILTER (is_overtaken) AS overtaken
FROM judged
GROUP BY arrival_day
