WITH entries AS (
    SELECT contract_id, 'product' AS list_kind,
           unnest(try_cast(product_ids AS JSON) ->> '$.ProductIDs[*].ID') AS listed_id
    FROM caught_up
    UNION ALL
    SELECT contract_id, 'service', unnest(try_cast(service_ids AS JSON) ->> '$.ServiceIDs[*].ID')
    FROM caught_up
)
SELECT *, count(*) AS times_listed FROM entries WHERE listed_id IS NOT NULL GROUP BY ALL
