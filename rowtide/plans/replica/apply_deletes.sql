SELECT contract_id, payload.*
FROM (
    SELECT DISTINCT ON (contract_id) *
    FROM all_writes
    WHERE event_type IS NULL OR event_type = 'delete'
    ORDER BY write_rank DESC
)
WHERE NOT is_deleted
