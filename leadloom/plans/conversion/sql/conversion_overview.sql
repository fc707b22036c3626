WITH c AS {{conversions}}
SELECT count(*) AS assignments,
       (SELECT count(*) FROM c) AS conversions,
       (SELECT count(*) FROM c) / nullif(count(*), 0) * 100 AS conversion_pct,
       min(week) AS first_week,
       max(week) AS last_week,
       count(DISTINCT week) AS weeks,
       count(DISTINCT campaign_name) AS campaigns
FROM {{assignments}}
