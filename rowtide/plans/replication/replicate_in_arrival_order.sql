SELECT contract_id, payload.*, topic_partition, topic_offset
FROM (
    SELECT DISTINCT ON (contract_id) *
    FROM topic_writes
    ORDER BY arrived_at DESC, topic_partition DESC, topic_offset DESC
)
WHERE NOT is_deleted
