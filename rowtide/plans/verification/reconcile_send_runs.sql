SELECT run_id, count(*) AS expected, count(live.contract_id) AS found,
       expected - found AS missing, missing > 0 AS failed
FROM (SELECT DISTINCT run_id, contract_id FROM sent_contracts) sent
LEFT JOIN topic_newest live ON live.contract_id = sent.contract_id AND NOT live.is_deleted
GROUP BY run_id
