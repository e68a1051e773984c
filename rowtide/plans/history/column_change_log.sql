SELECT *
FROM (
    SELECT log_sequence, event_number, new_id AS contract_id,
           unnest(['contract_id'] || json_keys(to_json(old_payload))) AS column_name,
           unnest([old_id] || (to_json(old_payload) ->> '$.*')) AS old_value,
           unnest([new_id] || (to_json(new_payload) ->> '$.*')) AS new_value
    FROM update_pairs
)
WHERE old_value IS DISTINCT FROM new_value
