WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY write_rank, contract_id) AS write_number FROM all_writes
), seen AS (
    SELECT r.request_id, r.contract_id, r.as_of_sequence, max(w.write_number) AS write_number
    FROM lookup_requests r
    LEFT JOIN numbered w ON w.contract_id = r.contract_id AND coalesce(w.log_sequence <= r.as_of_sequence, true)
    GROUP BY ALL
)
SELECT request_id, seen.contract_id, as_of_sequence, w.write_number IS NOT NULL AS found, payload.*
FROM seen
LEFT JOIN numbered w ON w.write_number = seen.write_number AND NOT w.is_deleted
