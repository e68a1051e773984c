WITH differences AS (
    SELECT *
    FROM (SELECT contract_id, payload AS kept FROM stored_newest WHERE NOT is_deleted)
    FULL JOIN (SELECT contract_id, payload AS dumped FROM dump) USING (contract_id)
    WHERE kept IS DISTINCT FROM dumped
), images AS (
    SELECT if(dumped IS NULL, 'delete', 'update_before') AS event_type, contract_id, kept AS payload
    FROM differences WHERE kept IS NOT NULL
    UNION ALL
    SELECT if(kept IS NULL, 'insert', 'update_after'), contract_id, dumped
    FROM differences WHERE dumped IS NOT NULL
)
SELECT 5000000000 AS log_sequence, if(event_type = 'update_after', 2, 1) AS event_number, event_type, contract_id,
       payload.*
FROM images
