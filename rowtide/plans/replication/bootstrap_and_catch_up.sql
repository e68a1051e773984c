WITH later AS (
    SELECT * FROM topic_newest WHERE log_sequence > 5000000000
)
SELECT contract_id, payload.*, 'topic' AS origin FROM later WHERE NOT is_deleted
UNION ALL
SELECT contract_id, payload.*, 'dump' FROM dump ANTI JOIN later USING (contract_id)
