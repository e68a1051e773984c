WITH images AS (
    SELECT DISTINCT ON (log_sequence, event_number, event_type) *
    FROM topic_valid
    WHERE log_sequence IS NOT NULL AND event_number IS NOT NULL
    ORDER BY contract_id DESC, payload_rank DESC
), before_images AS (
    SELECT log_sequence, event_number::BIGINT AS before_event, contract_id AS old_id, payload AS was
    FROM images WHERE event_type = 'update_before'
), after_images AS (
    SELECT log_sequence, event_number::BIGINT - 1 AS before_event, contract_id AS new_id, payload AS became
    FROM images WHERE event_type = 'update_after'
)
SELECT log_sequence, before_event,
       CASE WHEN new_id IS NULL THEN 'before_only' WHEN old_id IS NULL THEN 'after_only' ELSE 'paired' END AS status,
       old_id, new_id,
       CASE WHEN status = 'paired' THEN concat_ws(',',
           if(was.product_ids IS DISTINCT FROM became.product_ids, 'product_ids', NULL),
           if(was.service_ids IS DISTINCT FROM became.service_ids, 'service_ids', NULL),
           if(was.contract_info_assets IS DISTINCT FROM became.contract_info_assets, 'contract_info_assets', NULL),
           if(was.contract_operations IS DISTINCT FROM became.contract_operations, 'contract_operations', NULL),
           if(was.channels IS DISTINCT FROM became.channels, 'channels', NULL),
           if(was.applicable_location IS DISTINCT FROM became.applicable_location, 'applicable_location', NULL),
           if(was.tags IS DISTINCT FROM became.tags, 'tags', NULL))
       END AS changed_columns
FROM before_images
FULL JOIN after_images USING (log_sequence, before_event)
