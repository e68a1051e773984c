WITH kept AS (
    SELECT DISTINCT ON (contract_id, log_sequence, event_number) *
    FROM archive_writes
    WHERE log_sequence IS NOT NULL AND event_number IS NOT NULL
    ORDER BY write_rank DESC
), linked AS (
    SELECT *, lead(log_sequence) OVER in_order AS to_sequence, lead(event_number) OVER in_order AS to_event
    FROM kept
    WINDOW in_order AS (PARTITION BY contract_id ORDER BY position_rank)
)
SELECT contract_id, row_number() OVER (PARTITION BY contract_id ORDER BY position_rank) AS version_number,
       log_sequence AS from_sequence, event_number AS from_event, to_sequence, to_event,
       to_sequence IS NULL AS is_current, payload.*
FROM linked
WHERE NOT is_deleted
