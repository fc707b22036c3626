WITH steps AS (
    SELECT phone,
           product_group AS from_group,
           lead(product_group) OVER w AS to_group,
           date_diff('day', order_date, lead(order_date) OVER w) AS gap
    FROM {{qualifying_orders}}
    WHERE phone IS NOT NULL AND order_date IS NOT NULL
    WINDOW w AS (PARTITION BY phone ORDER BY order_date, order_id)
)
SELECT from_group,
       to_group,
       count(*) AS moves,
       count(DISTINCT phone) AS phones,
       count(*) / sum(count(*)) OVER (PARTITION BY from_group) * 100 AS share_pct,
       avg(gap) AS mean_days
FROM steps
WHERE gap IS NOT NULL
GROUP BY from_group, to_group
