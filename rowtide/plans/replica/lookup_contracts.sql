SELECT contract_id, payload.*
FROM stored_newest
WHERE NOT is_deleted AND contract_id IN (SELECT contract_id FROM lookup_requests)
