SELECT DISTINCT ON (contract_id) contract_id, payload.*, log_sequence, event_number, is_deleted
FROM archive_writes
ORDER BY write_rank DESC
