SELECT server_id, log_sequence,
       count(*) FILTER (event_type = 'insert') AS inserts,
       count(*) FILTER (event_type = 'update_before') AS before_images,
       count(*) FILTER (event_type = 'update_after') AS after_images,
       count(*) FILTER (event_type = 'delete') AS deletes,
       count(DISTINCT contract_id) AS contracts,
       greatest(max(event_number), 0) - count(DISTINCT event_number) FILTER (event_number > 0) AS missing_events,
       missing_events = 0 AND count(event_number) = count(*) AND before_images = after_images AS looks_whole
FROM (
    SELECT DISTINCT server_id, log_sequence, event_number, event_type, contract_id
    FROM archive_valid
    WHERE server_id IS NOT NULL AND log_sequence IS NOT NULL
)
GROUP BY server_id, log_sequence
