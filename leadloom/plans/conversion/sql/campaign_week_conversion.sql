WITH a AS (SELECT campaign_name, week, count(*) AS n FROM {{assignments}} GROUP BY ALL),
     c AS (SELECT campaign_name, week, count(*) AS n FROM {{conversions}} GROUP BY ALL),
     grid AS (
         SELECT campaign_name, unnest((SELECT list(DISTINCT week) FROM a)) AS week
         FROM (SELECT DISTINCT campaign_name FROM a WHERE campaign_name IS NOT NULL)
     )
SELECT campaign_name,
       week,
       coalesce(a.n, 0) AS assignments,
       coalesce(c.n, 0) AS conversions,
       coalesce(c.n / a.n * 100, 0) AS conversion_pct
FROM grid
LEFT JOIN a USING (campaign_name, week)
LEFT JOIN c USING (campaign_name, week)
