WITH sums AS (
    SELECT g.campaign_name,
           g.week,
           count(*) FILTER (WHERE sheet = 'assignments') AS assignments_4w,
           count(*) FILTER (WHERE sheet = 'conversions') AS conversions_4w
    FROM {{campaign_week_conversion}} g
    LEFT JOIN {{dated_report_rows}} r
      ON r.campaign_name = g.campaign_name AND r.week BETWEEN g.week - 21 AND g.week
    GROUP BY ALL
)
SELECT *, coalesce(conversions_4w / nullif(assignments_4w, 0) * 100, 0) AS conversion_pct_4w
FROM sums
