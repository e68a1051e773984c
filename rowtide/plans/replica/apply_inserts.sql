SELECT n.contract_id, unnest(n.payload),
       CASE
           WHEN o.contract_id IS NULL THEN 'created'
           WHEN o.payload_rank = n.payload_rank THEN 'unchanged'
           ELSE 'changed'
       END AS effect
FROM (
    SELECT DISTINCT ON (contract_id) *
    FROM all_writes
    WHERE event_type IS NULL OR event_type = 'insert'
    ORDER BY write_rank DESC
) n
LEFT JOIN stored_newest o ON o.contract_id = n.contract_id AND NOT o.is_deleted
WHERE NOT n.is_deleted
