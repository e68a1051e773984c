WITH days AS (
    SELECT DISTINCT file_day FROM change_records
), states AS (
    SELECT d.file_day, w.contract_id,
           coalesce(NOT first(is_deleted ORDER BY position_rank DESC, is_deleted DESC), false) AS is_live,
           coalesce(NOT first(is_deleted ORDER BY position_rank DESC, is_deleted DESC)
                        FILTER (w.file_day IS DISTINCT FROM d.file_day), false) AS was_live
    FROM days d
    LEFT JOIN all_writes w ON coalesce(w.file_day <= d.file_day, true)
    GROUP BY ALL
)
SELECT file_day, count(*) FILTER (is_live) AS live_contracts,
       count(*) FILTER (is_live AND NOT was_live) AS appeared, count(*) FILTER (was_live AND NOT is_live) AS vanished
FROM states
GROUP BY file_day
