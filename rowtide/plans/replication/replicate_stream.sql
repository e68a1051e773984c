SELECT contract_id, payload.* FROM topic_newest WHERE NOT is_deleted
