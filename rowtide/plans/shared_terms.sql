-- Common table expressions for the queries' SQL. In them:
--   payload       is a struct of the seven payload columns,
--   payload_rank  sorts payloads column by column, bytewise, nulls lowest,
--   position_rank sorts positions, nulls lowest,
--   write_rank    sorts the writes of one contract; the greatest is the newest.
known_fields AS (
    SELECT unnest(['domain', 'server_id', 'sequence', 'event_number', 'timestamp', 'event_type', 'Contract_ID',
                   'Product_IDs', 'Service_IDs', 'ContractInfoAssets', 'ContractOperations', 'Channels',
                   'ApplicableLocation', 'Tags'])
),
parsed_topic AS (
    SELECT *,
           CASE WHEN NOT is_announcement AND json_valid(message_value) THEN message_value::JSON END AS document
    FROM (
        SELECT *,
               coalesce(starts_with(message_value, '{"namespace": "MaxScaleChangeDataSchema.avro", "type": "record", "name": "ChangeRecord", "fields":'), false) AS is_announcement,
               coalesce(trim(message_value, E' \t\r\n') IN ('', 'null'), true) AS is_empty
        FROM topic
    )
),
checked_topic AS (
    SELECT *,
           coalesce(json_type(document) = 'OBJECT'
               AND (log_domain IS NOT NULL OR (document ->> 'domain') IS NULL)
               AND (server_id IS NOT NULL OR (document ->> 'server_id') IS NULL)
               AND (log_sequence IS NOT NULL OR (document ->> 'sequence') IS NULL)
               AND (event_number IS NOT NULL OR (document ->> 'event_number') IS NULL)
               AND (epoch_seconds IS NOT NULL OR (document ->> 'timestamp') IS NULL), false) AS is_well_formed
    FROM (
        SELECT *,
               try_cast(regexp_extract(document -> 'domain', '^-?[0-9]+$') AS INTEGER) AS log_domain,
               try_cast(regexp_extract(document -> 'server_id', '^-?[0-9]+$') AS INTEGER) AS server_id,
               try_cast(regexp_extract(document -> 'sequence', '^-?[0-9]+$') AS BIGINT) AS log_sequence,
               try_cast(regexp_extract(document -> 'event_number', '^-?[0-9]+$') AS INTEGER) AS event_number,
               try_cast(regexp_extract(document -> 'timestamp', '^-?[0-9]+$') AS BIGINT) AS epoch_seconds,
               document ->> 'event_type' AS event_type,
               document ->> 'Contract_ID' AS contract_id,
               {
                   'product_ids': document ->> 'Product_IDs',
                   'service_ids': document ->> 'Service_IDs',
                   'contract_info_assets': document ->> 'ContractInfoAssets',
                   'contract_operations': document ->> 'ContractOperations',
                   'channels': document ->> 'Channels',
                   'applicable_location': document ->> 'ApplicableLocation',
                   'tags': document ->> 'Tags'
               } AS payload
        FROM parsed_topic
    )
),
-- The topic, one row per delivery.
deliveries AS (
    SELECT *,
           DATE '1970-01-01' + floor(epoch_us(arrived_at) / 86400000000)::INTEGER AS arrival_day,
           event_type = 'delete' AS is_deleted,
           CASE
               WHEN is_announcement OR is_empty THEN 'skipped'
               WHEN NOT is_well_formed THEN 'malformed'
               WHEN event_type IS NULL
                   OR event_type NOT IN ('insert', 'update_before', 'update_after', 'delete') THEN 'bad_event_type'
               WHEN contract_id IS NULL THEN 'null_key'
               WHEN event_type = 'update_before' THEN 'ignored'
               WHEN event_type = 'insert' THEN 'inserted'
               WHEN event_type = 'update_after' THEN 'updated'
               ELSE 'deleted'
           END AS outcome
    FROM checked_topic
),
-- The topic, one row per message.
messages AS (
    SELECT DISTINCT ON (topic_partition, topic_offset) * FROM deliveries
),
topic_valid AS (
    SELECT *,
           [coalesce('+' || cell, '') FOR cell IN to_json(payload) ->> '$.*'] AS payload_rank,
           create_sort_key(log_sequence, 'ASC NULLS FIRST', event_number, 'ASC NULLS FIRST') AS position_rank,
           (position_rank, is_deleted, payload_rank) AS write_rank
    FROM deliveries
    WHERE outcome IN ('ignored', 'inserted', 'updated', 'deleted')
),
topic_writes AS (
    SELECT * FROM topic_valid WHERE event_type <> 'update_before'
),
topic_newest AS (
    SELECT DISTINCT ON (contract_id) * FROM topic_writes ORDER BY write_rank DESC
),
archive_valid AS (
    SELECT *,
           event_type = 'delete' AS is_deleted,
           struct_pack(product_ids, service_ids, contract_info_assets, contract_operations, channels,
                       applicable_location, tags) AS payload,
           [coalesce('+' || cell, '') FOR cell IN to_json(payload) ->> '$.*'] AS payload_rank,
           create_sort_key(log_sequence, 'ASC NULLS FIRST', event_number, 'ASC NULLS FIRST') AS position_rank,
           (position_rank, is_deleted, payload_rank) AS write_rank
    FROM change_records
    WHERE contract_id IS NOT NULL AND event_type IN ('insert', 'update_before', 'update_after', 'delete')
),
archive_writes AS (
    SELECT * FROM archive_valid WHERE event_type <> 'update_before'
),
archive_images AS (
    SELECT DISTINCT ON (log_sequence, event_number, event_type) *
    FROM archive_valid
    WHERE log_sequence IS NOT NULL AND event_number IS NOT NULL
    ORDER BY contract_id DESC, payload_rank DESC
),
update_pairs AS (
    SELECT b.log_sequence, b.event_number, b.position_rank,
           b.contract_id AS old_id, a.contract_id AS new_id, b.payload AS old_payload, a.payload AS new_payload
    FROM archive_images b
    JOIN archive_images a ON a.log_sequence = b.log_sequence AND a.event_number = b.event_number::BIGINT + 1
    WHERE b.event_type = 'update_before' AND a.event_type = 'update_after'
),
stored_writes AS (
    SELECT *,
           struct_pack(product_ids, service_ids, contract_info_assets, contract_operations, channels,
                       applicable_location, tags) AS payload,
           [coalesce('+' || cell, '') FOR cell IN to_json(payload) ->> '$.*'] AS payload_rank,
           create_sort_key(log_sequence, 'ASC NULLS FIRST', event_number, 'ASC NULLS FIRST') AS position_rank,
           (position_rank, is_deleted, payload_rank) AS write_rank
    FROM replica_state
),
stored_newest AS (
    SELECT DISTINCT ON (contract_id) * FROM stored_writes ORDER BY write_rank DESC
),
-- The stored replica and the archive together. Stored rows have no event type or file day.
all_writes AS (
    SELECT * FROM stored_writes UNION ALL BY NAME SELECT * FROM archive_writes
),
caught_up AS (
    SELECT * FROM (SELECT DISTINCT ON (contract_id) * FROM all_writes ORDER BY write_rank DESC) WHERE NOT is_deleted
),
dump AS (
    SELECT contract_id,
           struct_pack(product_ids, service_ids, contract_info_assets, contract_operations, channels,
                       applicable_location, tags) AS payload
    FROM source_contracts
)
