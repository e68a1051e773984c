SELECT (row_number() OVER (ORDER BY count(*) DESC, contract_id))::INTEGER AS place, contract_id, count(*) AS writes,
       count(*) / (SELECT count(*) FROM archive_writes) AS write_share, count(DISTINCT file_day) AS active_days
FROM archive_writes
GROUP BY contract_id
QUALIFY place <= 100
