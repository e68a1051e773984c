WITH spelt AS (
    SELECT topic_partition, topic_offset, contract_id, payload,
           translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS event_type,
           [nullif(number::VARCHAR, 'null')
            FOR number IN json_extract(document, ['domain', 'server_id', 'sequence', 'event_number', 'timestamp'])
           ] AS spellings
    FROM messages
    WHERE outcome IN ('malformed', 'bad_event_type', 'null_key') AND json_type(document) = 'OBJECT'
), digits AS (
    SELECT *, [regexp_extract(s, '^"(-?[0-9]+)"$', 1) || regexp_extract(s, '^(-?[0-9]+)(\.0+)?$', 1)
               FOR s IN spellings] AS numbers
    FROM spelt
)
SELECT topic_partition, topic_offset,
       try_cast(numbers[1] AS INTEGER) AS log_domain,
       try_cast(numbers[2] AS INTEGER) AS server_id,
       try_cast(numbers[3] AS BIGINT) AS log_sequence,
       try_cast(numbers[4] AS INTEGER) AS event_number,
       try_cast(numbers[5] AS BIGINT) AS epoch_seconds,
       event_type, contract_id, payload.*
FROM digits
WHERE contract_id IS NOT NULL
  AND event_type IN ('insert', 'update_before', 'update_after', 'delete')
  AND list_count([log_domain, server_id, log_sequence, event_number, epoch_seconds]) = list_count(spellings)
