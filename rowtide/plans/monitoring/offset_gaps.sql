SELECT topic_partition, lag(topic_offset) OVER in_order + 1 AS first_missing, topic_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_messages,
       lag(arrived_at) OVER in_order AS arrived_before, arrived_at AS arrived_after
FROM (SELECT DISTINCT topic_partition, topic_offset, arrived_at FROM change_topic)
WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_messages > 0
