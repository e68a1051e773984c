SELECT replace(event_type, '_after', '') AS action, log_sequence, event_number, contract_id, payload.*
FROM archive_writes
