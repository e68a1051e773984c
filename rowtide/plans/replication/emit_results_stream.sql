SELECT concat_ws('-', coalesce(log_sequence::VARCHAR, 'null'), coalesce(event_number::VARCHAR, 'null'),
                 coalesce(epoch_seconds::VARCHAR, 'null'), event_type, contract_id) AS change_key,
       event_type || '-' || contract_id AS process_id,
       log_domain, server_id, log_sequence, event_number, epoch_seconds, event_type, contract_id, payload.*
FROM topic_valid
