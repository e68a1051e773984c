SELECT contract_id, payload.*, log_sequence, event_number, is_deleted, audit_rows
FROM topic_newest
JOIN (SELECT contract_id, count(*) AS audit_rows FROM topic_writes GROUP BY contract_id) USING (contract_id)
