WITH a AS (
         SELECT CAST(date_trunc('week', l5) AS DATE) AS week, level2, count(*) AS n
         FROM {{family_milestones}}
         WHERE l5 IS NOT NULL
         GROUP BY ALL
     ),
     c AS (
         SELECT CAST(date_trunc('week', current_order_date) AS DATE) AS week, level2, count(*) AS n
         FROM {{paid_shipments}} LEFT JOIN campaigns USING (campaign_id)
         GROUP BY ALL
     )
SELECT a.week,
       a.level2,
       a.n AS assignments,
       coalesce(c.n, 0) AS conversions,
       coalesce(c.n, 0) / a.n * 100 AS conversion_pct
FROM a LEFT JOIN c ON a.week = c.week AND a.level2 IS NOT DISTINCT FROM c.level2
