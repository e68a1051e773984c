SELECT row_number() OVER (ORDER BY position_rank DESC, done DESC, contract_id DESC, payload_rank DESC) AS undo_order,
       (SELECT max(log_sequence) + 1 FROM change_records) AS log_sequence, undo_order::INTEGER AS event_number,
       CASE done
           WHEN 'insert' THEN 'delete'
           WHEN 'delete' THEN 'insert'
           WHEN 'update_before' THEN 'update_after'
           ELSE 'update_before'
       END AS event_type,
       contract_id, payload.*, undone_sequence, undone_event
FROM (
    SELECT DISTINCT log_sequence AS undone_sequence, event_number AS undone_event, position_rank,
                    event_type AS done, contract_id, payload, payload_rank
    FROM archive_valid
    WHERE log_sequence > 4500000000
)
