WITH per_contract AS (
    SELECT log_sequence, event_number, contract_id,
           count(DISTINCT (event_type, payload_rank)) AS kinds, count(*) AS filed
    FROM archive_valid
    WHERE log_sequence IS NOT NULL AND event_number IS NOT NULL
    GROUP BY ALL
)
SELECT log_sequence, event_number, sum(kinds)::BIGINT AS variants, count(*) AS contracts,
       sum(filed)::BIGINT AS filed_rows, max(kinds) > 1 AS same_contract
FROM per_contract
GROUP BY ALL
HAVING variants > 1
