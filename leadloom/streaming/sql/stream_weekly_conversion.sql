WITH counts AS (
    SELECT week,
           campaign_name,
           count(*) FILTER (WHERE sheet = 'assignments') AS assignments,
           count(*) FILTER (WHERE sheet = 'conversions') AS conversions
    FROM {{dated_report_rows}}
    GROUP BY ALL
)
SELECT *, coalesce(conversions / nullif(assignments, 0) * 100, 0) AS conversion_pct FROM counts
