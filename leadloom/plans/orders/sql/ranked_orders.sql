SELECT order_id, phone, order_date, CAST(month(order_date) AS INTEGER) AS order_month, price,
       package_name, product, product_group,
       dense_rank() OVER (PARTITION BY phone ORDER BY product_group NULLS LAST) AS product_rank,
       row_number() OVER (PARTITION BY phone ORDER BY order_date DESC NULLS FIRST, order_id DESC)
           AS recency_rank
FROM {{qualifying_orders}}
