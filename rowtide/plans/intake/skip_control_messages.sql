SELECT topic_partition, topic_offset, message_value FROM deliveries WHERE outcome <> 'skipped'
