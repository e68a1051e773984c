SELECT NULL::INTEGER AS log_domain, NULL::INTEGER AS server_id, 5000000000 AS log_sequence, 1 AS event_number,
       1740960000::BIGINT AS epoch_seconds, 'insert' AS event_type, contract_id, payload.*
FROM dump
