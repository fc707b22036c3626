SELECT *
FROM {{incremental_deal_milestones}}
JOIN deals USING (deal_id)
LEFT JOIN campaigns USING (campaign_id)
