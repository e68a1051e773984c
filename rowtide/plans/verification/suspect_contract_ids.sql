SELECT contract_id,
       translate(trim(contract_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded_id,
       folded_id = '' AS is_blank,
       length(contract_id) > 30 AS is_too_long,
       contract_id LIKE ' %' OR contract_id LIKE '% ' AS is_padded,
       count(*) OVER (PARTITION BY folded_id) - 1 AS lookalikes
FROM (SELECT DISTINCT contract_id FROM archive_valid)
QUALIFY is_blank OR is_too_long OR is_padded OR lookalikes > 0
