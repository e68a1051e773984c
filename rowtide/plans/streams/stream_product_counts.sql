SELECT product_id, count(DISTINCT contract_id) AS live_contracts
FROM (
    SELECT contract_id, unnest(try_cast(payload.product_ids AS JSON) ->> '$.ProductIDs[*].ID') AS product_id
    FROM topic_newest
    WHERE NOT is_deleted
)
WHERE product_id IS NOT NULL
GROUP BY product_id
