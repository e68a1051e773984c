WITH commits AS (
    SELECT log_sequence, min(server_id) AS server_id
    FROM change_records
    WHERE log_sequence IS NOT NULL AND server_id IS NOT NULL
    GROUP BY log_sequence
), islands AS (
    SELECT *, row_number() OVER (ORDER BY log_sequence)
              - row_number() OVER (PARTITION BY server_id ORDER BY log_sequence) AS island
    FROM commits
)
SELECT row_number() OVER (ORDER BY min(log_sequence)) AS stretch_number, server_id,
       min(log_sequence) AS first_sequence, max(log_sequence) AS last_sequence, count(*) AS transactions
FROM islands
GROUP BY server_id, island
