SELECT field_name, count(*) AS messages, count(field_value) AS filled,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM (
    SELECT arrived_at, unnest(json_keys(document)) AS field_name, unnest(document ->> '$.*') AS field_value
    FROM messages
    WHERE is_well_formed
)
WHERE field_name NOT IN (SELECT * FROM known_fields)
GROUP BY field_name
