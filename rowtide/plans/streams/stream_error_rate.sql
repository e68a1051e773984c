SELECT to_timestamp((floor(epoch(arrived_at) / 900) - quarters_back) * 900) AS window_start,
       count(*) AS deliveries,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome IN ('malformed', 'bad_event_type', 'null_key')) AS invalid,
       invalid / count(*) AS error_rate
FROM (SELECT arrived_at, outcome, unnest([0, 1, 2, 3]) AS quarters_back FROM deliveries)
GROUP BY window_start
