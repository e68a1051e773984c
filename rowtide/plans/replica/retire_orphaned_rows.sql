WITH last_moves AS (
    SELECT DISTINCT ON (old_id) * FROM update_pairs WHERE old_id <> new_id ORDER BY position_rank DESC
)
SELECT c.contract_id, m.new_id AS moved_to, m.log_sequence, m.event_number
FROM caught_up c
JOIN last_moves m ON m.old_id = c.contract_id AND m.position_rank > c.position_rank
