WITH activity AS (
    SELECT phone, 'order' AS kind, order_id AS id, order_date AS seen, price, product_group
    FROM {{qualifying_orders}}
    UNION
    SELECT phone, 'lead', lead_id, created_at, NULL, NULL
    FROM leads JOIN {{lead_phones}} USING (lead_id)
    UNION
    SELECT phone, 'deal', deal_id, created_at, NULL, NULL
    FROM deals JOIN {{contact_phones}} USING (contact_id)
)
SELECT phone,
       count(*) FILTER (WHERE kind = 'lead') AS leads,
       count(*) FILTER (WHERE kind = 'deal') AS deals,
       count(*) FILTER (WHERE kind = 'order') AS orders,
       CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) AS revenue,
       list_sort(list_distinct(list(product_group))) AS product_groups,
       min(seen) AS first_seen,
       max(seen) AS last_seen
FROM activity
WHERE phone IS NOT NULL
GROUP BY phone
