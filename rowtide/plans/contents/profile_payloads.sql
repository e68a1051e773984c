WITH names AS (
    SELECT unnest(['product_ids', 'service_ids', 'contract_info_assets', 'contract_operations', 'channels',
                   'applicable_location', 'tags']) AS column_name
), cells AS (
    SELECT unnest(json_keys(to_json(payload))) AS column_name, unnest(to_json(payload) ->> '$.*') AS cell
    FROM archive_writes
    WHERE NOT is_deleted
), kinds AS (
    SELECT *, CASE
                  WHEN cell IS NULL THEN 'null'
                  WHEN cell = '' THEN 'empty'
                  WHEN cell = chr(0) THEN 'nul'
                  WHEN json_type(try_cast(cell AS JSON)) = 'OBJECT' THEN 'object'
                  ELSE 'other'
              END AS kind
    FROM cells
)
SELECT column_name,
       count(*) FILTER (kind = 'null') AS null_values,
       count(*) FILTER (kind = 'empty') AS empty_values,
       count(*) FILTER (kind = 'nul') AS nul_values,
       count(*) FILTER (kind = 'object') AS json_objects,
       count(*) FILTER (kind = 'other') AS other_values,
       count(DISTINCT cell) AS distinct_values,
       max(strlen(cell)) AS max_bytes
FROM names
LEFT JOIN kinds USING (column_name)
GROUP BY column_name
