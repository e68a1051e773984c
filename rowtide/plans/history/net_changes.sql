SELECT CASE WHEN was IS NULL THEN 'insert' WHEN became IS NULL THEN 'delete' ELSE 'update' END AS action,
       contract_id, unnest(coalesce(became, was))
FROM (SELECT contract_id, payload AS was FROM stored_newest WHERE NOT is_deleted)
FULL JOIN (SELECT contract_id, payload AS became FROM caught_up) USING (contract_id)
WHERE was IS DISTINCT FROM became
