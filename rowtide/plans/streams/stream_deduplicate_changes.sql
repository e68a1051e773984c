SELECT DISTINCT log_domain, server_id, log_sequence, event_number, epoch_seconds, event_type, contract_id, payload.*
FROM topic_valid
