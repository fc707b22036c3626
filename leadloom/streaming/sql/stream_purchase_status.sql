SELECT phone, order_id, product_group, product_rank,
       if(product_rank >= 2, 'isbuy_2sp', 'isbuy') AS buyer_type,
       count(*) OVER (PARTITION BY phone) AS orders
FROM {{ranked_orders}}
WHERE phone IS NOT NULL
QUALIFY recency_rank = 1
