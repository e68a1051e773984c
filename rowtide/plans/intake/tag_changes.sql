SELECT contract_id, log_sequence, event_number,
       concat_ws('-', coalesce(log_sequence::VARCHAR, 'null'), coalesce(event_number::VARCHAR, 'null'),
                 coalesce(epoch_seconds::VARCHAR, 'null'), event_type, contract_id) AS change_key,
       event_type || '-' || contract_id AS process_id,
       event_type AS event_name
FROM archive_valid
