SELECT send_id, run_id, s.contract_id, count(arrived_at) > 0 AS confirmed, min(arrived_at) AS confirmed_at
FROM sent_contracts s
LEFT JOIN topic_writes w
    ON w.event_type = 'insert' AND w.contract_id = s.contract_id
    AND epoch_us(w.arrived_at) - epoch_us(s.sent_at) BETWEEN 0 AND 120000000
GROUP BY ALL
