WITH nobuy AS (
    SELECT week, count(*) FILTER (WHERE contains(lower(campaign_name), 'nobuy')) AS n
    FROM {{assignments}}
    GROUP BY week
)
SELECT week,
       assignments,
       n AS nobuy_assignments,
       n / assignments * 100 AS nobuy_share_pct,
       conversion_pct
FROM {{weekly_conversion}} JOIN nobuy USING (week)
