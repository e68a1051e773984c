WITH placed AS (
    SELECT * FROM archive_valid WHERE log_sequence IS NOT NULL AND event_number IS NOT NULL
), images AS (
    SELECT DISTINCT ON (contract_id, position_rank, event_type) *, payload AS shown
    FROM placed WHERE event_type IN ('update_before', 'delete') ORDER BY payload_rank DESC
), writes AS (
    SELECT DISTINCT ON (contract_id, position_rank) *, payload AS written
    FROM placed WHERE event_type <> 'update_before' ORDER BY write_rank DESC
)
SELECT i.contract_id, i.log_sequence, i.event_number, i.event_type,
       w.log_sequence AS previous_sequence, w.event_number AS previous_event,
       concat_ws(',',
           if(shown.product_ids IS DISTINCT FROM written.product_ids, 'product_ids', NULL),
           if(shown.service_ids IS DISTINCT FROM written.service_ids, 'service_ids', NULL),
           if(shown.contract_info_assets IS DISTINCT FROM written.contract_info_assets, 'contract_info_assets', NULL),
           if(shown.contract_operations IS DISTINCT FROM written.contract_operations, 'contract_operations', NULL),
           if(shown.channels IS DISTINCT FROM written.channels, 'channels', NULL),
           if(shown.applicable_location IS DISTINCT FROM written.applicable_location, 'applicable_location', NULL),
           if(shown.tags IS DISTINCT FROM written.tags, 'tags', NULL)) AS differing_columns
FROM images i
ASOF JOIN writes w ON w.contract_id = i.contract_id AND i.position_rank > w.position_rank
WHERE NOT w.is_deleted AND w.payload_rank <> i.payload_rank
