WITH a AS (SELECT week, count(*) AS n FROM {{assignments}} GROUP BY week),
     c AS (SELECT week, count(*) AS n FROM {{conversions}} GROUP BY week)
SELECT week,
       strftime(week, '%d/%m') AS week_label,
       a.n AS assignments,
       coalesce(c.n, 0) AS conversions,
       coalesce(c.n, 0) / a.n * 100 AS conversion_pct
FROM a LEFT JOIN c USING (week)
