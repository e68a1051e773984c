WITH sightings AS (
    SELECT log_domain, server_id, log_sequence, event_number, epoch_seconds, event_type, contract_id, payload.*,
           'archive' AS seen
    FROM archive_valid
    UNION ALL
    SELECT log_domain, server_id, log_sequence, event_number, epoch_seconds, event_type, contract_id, payload.*,
           'topic'
    FROM topic_valid
)
SELECT * EXCLUDE (seen), bool_or(seen = 'archive') AS in_archive, bool_or(seen = 'topic') AS in_topic
FROM sightings
GROUP BY ALL
