WITH stops AS (
    SELECT DISTINCT ON (topic_partition) topic_partition, topic_offset AS stop_offset, outcome AS reason, message_value
    FROM messages
    WHERE outcome IN ('malformed', 'bad_event_type', 'null_key')
    ORDER BY topic_offset
)
SELECT topic_partition, stop_offset, reason, stops.message_value,
       count(*) FILTER (coalesce(topic_offset < stop_offset, true)) AS consumed,
       count(*) FILTER (coalesce(topic_offset < stop_offset, true)
                        AND outcome IN ('inserted', 'updated', 'deleted')) AS writes,
       count(*) FILTER (topic_offset >= stop_offset) AS pending
FROM messages
LEFT JOIN stops USING (topic_partition)
GROUP BY ALL
