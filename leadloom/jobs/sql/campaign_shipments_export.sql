SELECT phone, current_order_date
FROM {{shipment_extract_rows}}
WHERE level2 = 'Partner Demo' AND campaign_name = 'Shop_Demo_Team_North_c1'
