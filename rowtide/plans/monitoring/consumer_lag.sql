SELECT consumer_group, c.topic_partition, committed_at, next_offset, max(topic_offset) + 1 AS end_offset,
       CASE WHEN end_offset IS NOT NULL THEN greatest(end_offset - next_offset, 0) END AS offsets_behind
FROM offset_commits c
LEFT JOIN change_topic t ON t.topic_partition = c.topic_partition AND t.arrived_at <= c.committed_at
GROUP BY consumer_group, c.topic_partition, committed_at, next_offset
