WITH parts AS (
    SELECT utm_content,
           CAST(freeze_price AS DOUBLE) / count(*) OVER (PARTITION BY shipment_id) AS amount
    FROM deals LEFT JOIN {{paid_shipments}} USING (shipment_id)
)
SELECT utm_content,
       count(*) AS deals,
       count(amount) AS paid_deals,
       count(amount) / count(*) * 100 AS paid_pct,
       coalesce(sum(amount), 0) AS revenue
FROM parts
GROUP BY utm_content
