SELECT contract_id, payload.* FROM archive_valid
