SELECT contract_id, log_sequence, event_number,
       NOT EXISTS (
           SELECT 1 FROM archive_writes w
           WHERE w.contract_id = t.contract_id AND NOT w.is_deleted AND w.position_rank <= t.position_rank
       ) AS purged
FROM stored_newest t
WHERE is_deleted
