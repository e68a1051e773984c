WITH latest AS (
    SELECT DISTINCT ON (contract_id) *
    FROM topic_writes
    ORDER BY arrived_at DESC, topic_partition DESC, topic_offset DESC
)
SELECT contract_id,
       CASE WHEN n.is_deleted THEN 'revived' WHEN l.is_deleted THEN 'lost' ELSE 'stale' END AS drift,
       n.log_sequence AS newest_sequence, l.log_sequence AS last_sequence
FROM topic_newest n
JOIN latest l USING (contract_id)
WHERE n.is_deleted <> l.is_deleted OR (NOT n.is_deleted AND n.payload_rank <> l.payload_rank)
