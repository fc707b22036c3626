WITH a AS (SELECT campaign_name, count(*) AS n FROM {{assignments}} GROUP BY campaign_name),
     c AS (SELECT campaign_name, count(*) AS n FROM {{conversions}} GROUP BY campaign_name),
     named AS (
         SELECT campaign_name,
                replace(replace(replace(campaign_name,
                    'Shop_Consult-Demo_', ''), 'Shop_Consult_Demo_', ''), 'Shop_', '') AS stem,
                a.n AS assignments,
                coalesce(c.n, 0) AS conversions
         FROM a LEFT JOIN c USING (campaign_name)
         WHERE campaign_name IS NOT NULL
     )
SELECT campaign_name,
       CASE WHEN length(stem) > 40 THEN substring(stem, 1, 37) || '...' ELSE stem END AS short_name,
       assignments,
       conversions,
       conversions / assignments * 100 AS conversion_pct,
       assignments / (SELECT sum(n) FROM a) * 100 AS assignment_share_pct,
       conversions / (SELECT sum(n) FROM c) * 100 AS conversion_share_pct,
       row_number() OVER (ORDER BY assignments DESC, campaign_name) AS position
FROM named
