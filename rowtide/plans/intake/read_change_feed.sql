SELECT topic_partition, topic_offset, arrived_at, arrival_day, message_key, message_value FROM messages
