WITH paid AS {{paid_shipments}},
     ids AS (
         SELECT order_id FROM purchases WHERE price > 0
         UNION
         SELECT order_id FROM paid WHERE order_id IS NOT NULL
     )
SELECT ids.order_id,
       o.price,
       count(s.shipment_id) AS shipments,
       CAST(coalesce(sum(s.freeze_price), 0) AS DECIMAL(28, 2)) AS shipped_amount,
       CASE WHEN count(o.order_id) = 0 THEN 'no_order'
            WHEN count(s.shipment_id) = 0 THEN 'not_shipped'
            WHEN count(s.shipment_id) >= 2 THEN 'shipped_twice'
            WHEN o.price = sum(s.freeze_price) THEN 'ok'
            ELSE 'price_differs'
       END AS finding
FROM ids
LEFT JOIN purchases o ON o.order_id = ids.order_id
LEFT JOIN paid s ON s.order_id = ids.order_id
GROUP BY ids.order_id, o.price
