WITH sent AS (
    SELECT contract_id, payload, false AS is_deleted,
           (create_sort_key(5000000000, 'ASC NULLS FIRST', 1, 'ASC NULLS FIRST'), false,
            [coalesce('+' || cell, '') FOR cell IN to_json(payload) ->> '$.*']) AS write_rank
    FROM dump
), newest AS (
    SELECT DISTINCT ON (contract_id) contract_id, NOT is_deleted AS found, if(is_deleted, NULL, payload) AS payload
    FROM (SELECT * FROM sent UNION ALL BY NAME SELECT * FROM stored_writes)
    ORDER BY write_rank DESC
)
SELECT contract_id, found, payload.* FROM newest WHERE contract_id IN (SELECT contract_id FROM dump)
