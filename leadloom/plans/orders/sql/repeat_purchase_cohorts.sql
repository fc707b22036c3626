WITH dated AS (
         SELECT *,
                CAST(date_trunc('month', min(order_date) OVER (PARTITION BY phone)) AS DATE)
                    AS cohort_month
         FROM {{qualifying_orders}}
         WHERE phone IS NOT NULL AND order_date IS NOT NULL
     ),
     sizes AS (SELECT cohort_month, count(DISTINCT phone) AS cohort_size FROM dated GROUP BY ALL),
     cells AS (
         SELECT cohort_month,
                CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
                count(DISTINCT phone) AS buyers,
                CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
         FROM dated
         GROUP BY ALL
     )
SELECT cohort_month, months_since, cohort_size, buyers,
       buyers / cohort_size * 100 AS retention_pct,
       revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
FROM cells JOIN sizes USING (cohort_month)
