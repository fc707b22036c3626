WITH history AS (
    SELECT a.row_id,
           a.phone,
           a.campaign_name,
           a.campaign_name ILIKE '%nobuy%' AS nobuy,
           a.campaign_name ILIKE '%isbuy%' AS isbuy,
           count(o.order_id) AS earlier_orders,
           max(o.order_date) AS last_order_date
    FROM {{assignments}} a
    LEFT JOIN {{qualifying_orders}} o ON o.phone = a.phone AND o.order_date < a.happened_at
    WHERE a.phone IS NOT NULL
    GROUP BY ALL
)
SELECT row_id, phone, campaign_name,
       if(nobuy, 'buyer_in_nobuy', 'non_buyer_in_isbuy') AS finding,
       earlier_orders, last_order_date
FROM history
WHERE (nobuy AND NOT isbuy AND earlier_orders > 0) OR (isbuy AND NOT nobuy AND earlier_orders = 0)
