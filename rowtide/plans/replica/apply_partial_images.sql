SELECT contract_id,
       first(product_ids ORDER BY write_rank DESC) FILTER (product_ids IS NOT NULL)
           AS product_ids,
       first(service_ids ORDER BY write_rank DESC) FILTER (service_ids IS NOT NULL)
           AS service_ids,
       first(contract_info_assets ORDER BY write_rank DESC) FILTER (contract_info_assets IS NOT NULL)
           AS contract_info_assets,
       first(contract_operations ORDER BY write_rank DESC) FILTER (contract_operations IS NOT NULL)
           AS contract_operations,
       first(channels ORDER BY write_rank DESC) FILTER (channels IS NOT NULL)
           AS channels,
       first(applicable_location ORDER BY write_rank DESC) FILTER (applicable_location IS NOT NULL)
           AS applicable_location,
       first(tags ORDER BY write_rank DESC) FILTER (tags IS NOT NULL)
           AS tags
FROM archive_writes w
WHERE NOT EXISTS (
    SELECT 1 FROM archive_writes d
    WHERE d.contract_id = w.contract_id AND d.is_deleted AND d.position_rank >= w.position_rank
)
GROUP BY contract_id
