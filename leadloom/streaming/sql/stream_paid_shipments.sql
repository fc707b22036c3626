SELECT DISTINCT shipment_id, shipment_modified_date, campaign_id, phone, freeze_price,
       current_order_date, c.campaign_name
FROM shipments JOIN campaigns c USING (campaign_id)
WHERE shipment_id IS NOT NULL AND freeze_price > 0 AND level2 = 'Partner Demo'
