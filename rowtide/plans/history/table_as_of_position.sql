SELECT as_of_sequence, contract_id, payload.*
FROM (
    SELECT DISTINCT ON (as_of_sequence, contract_id) *
    FROM (SELECT *, unnest([2000000000, 3000000000, 4000000000]) AS as_of_sequence FROM all_writes)
    WHERE coalesce(log_sequence <= as_of_sequence, true)
    ORDER BY write_rank DESC
)
WHERE NOT is_deleted
