SELECT contract_id,
       CASE WHEN kept IS NULL THEN 'missing' WHEN dumped IS NULL THEN 'extra' ELSE 'different' END AS status,
       CASE WHEN status = 'different' THEN concat_ws(',',
           if(kept.product_ids IS DISTINCT FROM dumped.product_ids, 'product_ids', NULL),
           if(kept.service_ids IS DISTINCT FROM dumped.service_ids, 'service_ids', NULL),
           if(kept.contract_info_assets IS DISTINCT FROM dumped.contract_info_assets, 'contract_info_assets', NULL),
           if(kept.contract_operations IS DISTINCT FROM dumped.contract_operations, 'contract_operations', NULL),
           if(kept.channels IS DISTINCT FROM dumped.channels, 'channels', NULL),
           if(kept.applicable_location IS DISTINCT FROM dumped.applicable_location, 'applicable_location', NULL),
           if(kept.tags IS DISTINCT FROM dumped.tags, 'tags', NULL))
       END AS differing_columns
FROM (SELECT contract_id, payload AS kept FROM caught_up)
FULL JOIN (SELECT contract_id, payload AS dumped FROM dump) USING (contract_id)
WHERE kept IS DISTINCT FROM dumped
