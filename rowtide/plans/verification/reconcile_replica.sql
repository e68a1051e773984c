SELECT DISTINCT contract_id, contract_id IN (SELECT contract_id FROM topic_newest WHERE NOT is_deleted) AS found
FROM sent_contracts
