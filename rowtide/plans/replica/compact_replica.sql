SELECT contract_id, payload.*, log_sequence, event_number, is_deleted, rows_dropped
FROM stored_newest
JOIN (SELECT contract_id, count(*) - 1 AS rows_dropped FROM replica_state GROUP BY contract_id) USING (contract_id)
