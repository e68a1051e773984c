WITH kept AS (
    SELECT DISTINCT ON (contract_id, position_rank) *
    FROM archive_writes
    WHERE log_sequence IS NOT NULL AND event_number IS NOT NULL
    ORDER BY list_position(['delete', 'update_after', 'insert'], event_type)
)
SELECT contract_id, log_sequence, event_number,
       CASE lag(event_type) OVER in_order || ' then ' || event_type
           WHEN 'insert then insert' THEN 'insert_over_live'
           WHEN 'update_after then insert' THEN 'insert_over_live'
           WHEN 'delete then update_after' THEN 'update_of_deleted'
           WHEN 'delete then delete' THEN 'double_delete'
       END AS violation,
       lag(log_sequence) OVER in_order AS previous_sequence, lag(event_number) OVER in_order AS previous_event
FROM kept
WINDOW in_order AS (PARTITION BY contract_id ORDER BY position_rank)
QUALIFY violation IS NOT NULL
