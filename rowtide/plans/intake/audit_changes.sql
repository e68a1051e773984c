SELECT topic_partition, topic_offset, outcome,
       if(is_valid, identifier, NULL) AS change_key,
       if(is_valid, event_type || '-' || contract_id, NULL) AS process_id,
       message_value
FROM (
    SELECT *, outcome IN ('ignored', 'inserted', 'updated', 'deleted') AS is_valid,
           concat_ws('-', coalesce(log_sequence::VARCHAR, 'null'), coalesce(event_number::VARCHAR, 'null'),
                     coalesce(epoch_seconds::VARCHAR, 'null'), event_type, contract_id) AS identifier
    FROM messages
)
