SELECT row_id, phone, tier, stage_name, product_rank, product_group,
       if(regexp_matches(stage_name, '^[\t-\r\x1C-\x1F\x85\pZ]*L[5-8]'), 'Deal', 'Lead')
           AS stage_class,
       CASE WHEN product_rank >= 2 THEN 'isbuy_2sp' WHEN product_rank = 1 THEN 'isbuy' ELSE 'nobuy'
       END AS buyer_type,
       CASE WHEN product_group ILIKE '%edu%' THEN 'Edu'
            WHEN product_group ILIKE '%babi%' THEN 'Babi'
            WHEN product_group ILIKE '%tutor%' THEN 'Tutor'
       END AS product_key
FROM audience
LEFT JOIN {{deal_stage_by_phone}} USING (phone)
LEFT JOIN {{purchase_status_by_phone}} USING (phone)
