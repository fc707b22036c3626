WITH routed AS (
    SELECT *,
           '[\x00-\x08\x0B\x0C\x0E-\x1F]' AS control,
           CASE WHEN buyer_type = 'isbuy_2sp'
                THEN 'Shop_Consult_Demo_isbuy_' || stage_class || '_2sp_c' || tier
                WHEN buyer_type = 'isbuy' AND product_key IS NOT NULL
                THEN 'Shop_Consult-Demo_isbuy_' || product_key || '_' || lower(stage_class)
                     || '_c' || tier
                ELSE 'Shop_Consult_Demo_nobuy_' || stage_class || '_c' || tier
           END AS campaign
    FROM {{classified_audience}}
)
SELECT row_id,
       regexp_replace(phone, control, '', 'g') AS phone,
       regexp_replace(tier, control, '', 'g') AS tier,
       regexp_replace(stage_name, control, '', 'g') AS stage_name,
       product_rank,
       regexp_replace(product_group, control, '', 'g') AS product_group,
       regexp_replace(campaign, control, '', 'g') AS campaign_mapped
FROM routed
