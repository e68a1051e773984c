WITH arrays AS (
    SELECT log_sequence, event_number, new_id AS contract_id,
           try_cast(old_payload.product_ids AS JSON) -> '$.ProductIDs' AS old_list,
           try_cast(new_payload.product_ids AS JSON) -> '$.ProductIDs' AS new_list
    FROM update_pairs
), readable AS (
    SELECT * FROM arrays WHERE json_type(old_list) = 'ARRAY' AND json_type(new_list) = 'ARRAY'
), sides AS (
    SELECT log_sequence, event_number, contract_id, unnest(old_list ->> '$[*].ID') AS product_id, 'removed' AS side
    FROM readable
    UNION
    SELECT log_sequence, event_number, contract_id, unnest(new_list ->> '$[*].ID'), 'added'
    FROM readable
)
SELECT log_sequence, event_number, contract_id, product_id, min(side) AS direction
FROM sides
WHERE product_id IS NOT NULL
GROUP BY ALL
HAVING count(*) = 1
