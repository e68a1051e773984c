SELECT *, CASE flag_text WHEN 'true' THEN true WHEN 'false' THEN false END AS allowed
FROM (
    SELECT contract_id, unnest(json_keys(flags)) AS operation_name, unnest(flags ->> '$.*') AS flag_text
    FROM (SELECT contract_id, try_cast(contract_operations AS JSON) -> '$.ContractOperations' AS flags FROM caught_up)
    WHERE json_type(flags) = 'OBJECT'
)
