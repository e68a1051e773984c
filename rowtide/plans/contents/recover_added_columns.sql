WITH newest AS (
    SELECT DISTINCT ON (contract_id) *
    FROM topic_writes
    ORDER BY write_rank DESC, arrived_at DESC, topic_partition DESC, topic_offset DESC
)
SELECT *
FROM (
    SELECT contract_id, unnest(json_keys(document)) AS field_name, unnest(document ->> '$.*') AS field_value
    FROM newest
    WHERE NOT is_deleted
)
WHERE field_name NOT IN (SELECT * FROM known_fields)
