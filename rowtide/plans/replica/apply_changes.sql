SELECT contract_id, payload.* FROM caught_up
