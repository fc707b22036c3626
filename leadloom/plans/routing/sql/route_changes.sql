WITH old_deals AS (SELECT * FROM deals WHERE coalesce(created_at < '2025-04-01', true)),
     old_history AS (SELECT * FROM stage_history WHERE coalesce(entered_at < '2025-04-01', true)),
     old_purchases AS (SELECT * FROM purchases WHERE coalesce(order_date < '2025-04-01', true)),
     earlier AS (
         WITH deals AS (SELECT * FROM old_deals),
              stage_history AS (SELECT * FROM old_history),
              purchases AS (SELECT * FROM old_purchases)
         SELECT row_id, campaign_mapped AS old_campaign FROM {{route_audience}}
     ),
     later AS (SELECT row_id, campaign_mapped AS new_campaign FROM {{route_audience}})
SELECT row_id, phone, old_campaign, new_campaign
FROM audience JOIN earlier USING (row_id) JOIN later USING (row_id)
WHERE old_campaign <> new_campaign
