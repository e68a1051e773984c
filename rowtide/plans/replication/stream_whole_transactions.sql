WITH events AS (
    SELECT DISTINCT log_sequence, event_number
    FROM topic_valid
    WHERE log_sequence IS NOT NULL AND (log_domain IS NOT NULL OR server_id IS NOT NULL)
), markers AS (
    SELECT DISTINCT log_sequence, event_count FROM commit_markers
), tallies AS (
    SELECT log_sequence, event_count, max(event_number) AS highest_event,
           greatest(coalesce(event_count, max(event_number)), 0)
               - count(*) FILTER (event_number BETWEEN 1 AND coalesce(event_count, event_number)) AS missing_events
    FROM events FULL JOIN markers USING (log_sequence)
    GROUP BY log_sequence, event_count
)
SELECT log_sequence,
       CASE
           WHEN event_count IS NULL THEN 'unmarked'
           WHEN missing_events > 0 THEN 'incomplete'
           WHEN highest_event > event_count THEN 'partly_released'
           ELSE 'released'
       END AS status,
       event_count, highest_event, missing_events
FROM tallies
