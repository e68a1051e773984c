WITH starts AS (
    SELECT DISTINCT ON (topic_partition) topic_partition, next_offset
    FROM offset_commits
    WHERE consumer_group = 'replica'
    ORDER BY committed_at DESC, next_offset DESC
)
SELECT DISTINCT ON (contract_id) contract_id, payload.*, log_sequence, event_number, is_deleted
FROM topic_writes
LEFT JOIN starts USING (topic_partition)
WHERE coalesce(topic_offset >= next_offset, true)
ORDER BY write_rank DESC
