SELECT s.shipment_id, s.table_source, s.order_id, s.phone, s.freeze_price, s.current_order_date,
       CAST(s.shipment_modified_date AS DATE) AS modified_date,
       if(s.order_date = s.current_order_date, '1.Đóng băng unique', '2.Đóng băng trùng')
           AS freeze_status,
       c.level2, o.group_id, d.deal_id, d.utm_content, l.lead_id, l.agent_login
FROM shipments s
LEFT JOIN purchases o ON o.order_id = s.order_id
LEFT JOIN campaigns c ON c.campaign_id = s.campaign_id
LEFT JOIN deals d ON d.shipment_id = s.shipment_id
LEFT JOIN leads l ON l.deal_id = d.deal_id
WHERE s.freeze_price > 0
