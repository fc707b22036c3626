WITH families AS (
    SELECT campaign_name, level2
    FROM campaigns
    QUALIFY row_number() OVER (PARTITION BY campaign_name ORDER BY campaign_id) = 1
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       level2,
       product_group,
       count(*) AS orders,
       count(DISTINCT phone) AS buyers,
       CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
FROM {{qualifying_orders}} LEFT JOIN families USING (campaign_name)
GROUP BY ALL
