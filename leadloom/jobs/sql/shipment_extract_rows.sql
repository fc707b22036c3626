SELECT c.level2,
       c.campaign_name,
       regexp_replace(s.phone, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS phone,
       s.current_order_date
FROM shipments s
JOIN campaigns c ON c.campaign_id = s.campaign_id
LEFT JOIN deals d ON d.shipment_id = s.shipment_id
LEFT JOIN leads l ON l.deal_id = d.deal_id
WHERE s.freeze_price > 0
