WITH links(link, target) AS (
         VALUES ('stage_history.deal_id', 'deals'),
                ('leads.deal_id', 'deals'),
                ('deals.shipment_id', 'shipments'),
                ('shipments.order_id', 'purchases'),
                ('purchases.package_id', 'packages'),
                ('deals.campaign_id', 'campaigns'),
                ('leads.campaign_id', 'campaigns'),
                ('shipments.campaign_id', 'campaigns'),
                ('deals.contact_id', 'phones')
     ),
     sources(link, id) AS (
         SELECT 'stage_history.deal_id', deal_id FROM stage_history
         UNION ALL SELECT 'leads.deal_id', deal_id FROM leads
         UNION ALL SELECT 'deals.shipment_id', shipment_id FROM deals
         UNION ALL SELECT 'shipments.order_id', order_id FROM shipments
         UNION ALL SELECT 'purchases.package_id', package_id FROM purchases
         UNION ALL SELECT 'deals.campaign_id', campaign_id FROM deals
         UNION ALL SELECT 'leads.campaign_id', campaign_id FROM leads
         UNION ALL SELECT 'shipments.campaign_id', campaign_id FROM shipments
         UNION ALL SELECT 'deals.contact_id', contact_id FROM deals
     ),
     targets(target, id) AS (
         SELECT 'deals', deal_id FROM deals
         UNION ALL SELECT 'shipments', shipment_id FROM shipments
         UNION ALL SELECT 'purchases', order_id FROM purchases
         UNION ALL SELECT 'packages', package_id FROM packages
         UNION ALL SELECT 'campaigns', campaign_id FROM campaigns
         UNION ALL SELECT 'phones', contact_id FROM {{contact_phones}}
     ),
     matched AS (
         SELECT link, id, coalesce(n, 0) AS n
         FROM sources
         JOIN links USING (link)
         LEFT JOIN (SELECT target, id, count(*) AS n FROM targets GROUP BY ALL) USING (target, id)
     )
SELECT link,
       count(n) AS total_rows,
       count(n) FILTER (WHERE id IS NULL) AS null_rows,
       count(id) FILTER (WHERE n = 0) AS orphan_rows,
       count(id) FILTER (WHERE n = 1) AS single_rows,
       count(id) FILTER (WHERE n > 1) AS fanout_rows
FROM links LEFT JOIN matched USING (link)
GROUP BY link
