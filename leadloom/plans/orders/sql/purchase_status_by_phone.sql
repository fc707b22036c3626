SELECT phone, order_id, product_rank, product_group
FROM {{ranked_orders}}
WHERE recency_rank = 1 AND phone IS NOT NULL
