SELECT 'cell' AS section, campaign_name AS name, week, assignments, conversions, conversion_pct
FROM {{campaign_week_conversion}}
UNION ALL
SELECT 'overview', NULL, NULL, assignments, conversions, conversion_pct FROM {{conversion_overview}}
UNION ALL
SELECT 'week', NULL, week, assignments, conversions, conversion_pct FROM {{weekly_conversion}}
UNION ALL
SELECT 'campaign', campaign_name, NULL, assignments, conversions, conversion_pct
FROM {{campaign_conversion}}
UNION ALL
SELECT 'segment', segment, NULL, assignments, conversions, conversion_pct
FROM {{segment_conversion}}
