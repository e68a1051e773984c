WITH announced AS (
    SELECT topic_partition, topic_offset, arrived_at, try_cast(message_value AS JSON) -> '$.fields' AS fields
    FROM messages
    WHERE is_announcement
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, topic_partition, topic_offset) AS turn
    FROM announced
    WHERE json_type(fields) = 'ARRAY'
), entries AS (
    SELECT turn, unnest(fields -> '$[*]') AS field, generate_subscripts(fields -> '$[*]', 1) AS place FROM numbered
), listed AS (
    SELECT DISTINCT ON (turn, column_name) turn, field ->> '$.name' AS column_name,
           field ->> '$.real_type' AS real_type, try_cast(field ->> '$.length' AS BIGINT) AS length
    FROM entries
    WHERE column_name IS NOT NULL AND real_type IS NOT NULL
    ORDER BY place
)
SELECT topic_partition, topic_offset, arrived_at, column_name,
       CASE WHEN o.real_type IS NULL THEN 'added' WHEN n.real_type IS NULL THEN 'removed' ELSE 'altered' END
           AS change_kind,
       o.real_type AS old_type, o.length AS old_length, n.real_type AS new_type, n.length AS new_length
FROM listed n
FULL JOIN (SELECT * REPLACE (turn + 1 AS turn) FROM listed) o USING (turn, column_name)
JOIN numbered USING (turn)
WHERE o.real_type IS DISTINCT FROM n.real_type OR o.length IS DISTINCT FROM n.length
