SELECT shipment_id, table_source, shipment_modified_date, freeze_price, current_order_date,
       order_id, campaign_id, phone
FROM shipments
WHERE shipment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY shipment_modified_date DESC NULLS LAST, table_source DESC NULLS LAST,
             freeze_price DESC NULLS LAST, current_order_date DESC NULLS LAST,
             order_id DESC NULLS LAST, campaign_id DESC NULLS LAST, phone DESC NULLS LAST
) = 1
