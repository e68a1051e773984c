SELECT topic_partition, topic_offset,
       log_domain, server_id, log_sequence, event_number, epoch_seconds, event_type, contract_id, payload.*
FROM messages
WHERE is_well_formed
