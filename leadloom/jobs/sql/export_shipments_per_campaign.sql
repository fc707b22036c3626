SELECT p.level2,
       p.campaign_name,
       count(r.level2) > 0 AS written,
       count(r.level2) AS row_count,
       count(DISTINCT r.phone) AS phones,
       max(r.current_order_date) AS last_order_date
FROM (SELECT DISTINCT level2, campaign_name FROM campaigns) p
LEFT JOIN {{shipment_extract_rows}} r ON r.level2 = p.level2 AND r.campaign_name = p.campaign_name
WHERE p.level2 IS NOT NULL AND p.campaign_name IS NOT NULL
GROUP BY p.level2, p.campaign_name
