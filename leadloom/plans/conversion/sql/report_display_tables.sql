WITH wide AS (
         SELECT 'overview' AS report_table, 'all' AS row_key,
                strftime(first_week, '%d/%m') || ' - ' || strftime(last_week, '%d/%m') AS row_label,
                *
         FROM {{conversion_overview}}
         UNION ALL BY NAME
         SELECT 'weekly' AS report_table, CAST(week AS VARCHAR) AS row_key,
                week_label AS row_label, *
         FROM {{weekly_conversion}}
         UNION ALL BY NAME
         SELECT 'campaigns' AS report_table, campaign_name AS row_key,
                substring(short_name, 1, 42) AS row_label, *
         FROM {{campaign_conversion}}
         UNION ALL BY NAME
         SELECT 'segments' AS report_table, segment AS row_key, segment AS row_label, *
         FROM {{segment_conversion}}
         UNION ALL BY NAME
         SELECT 'findings' AS report_table, 'all' AS row_key, verdict AS row_label, *
         FROM {{segment_findings}}
     ),
     figures AS (
         SELECT *,
                unnest(if(report_table = 'findings', ['weeks', 'correlation', 'lift'],
                          ['assignments', 'conversions', 'conversion_pct'])
                       || if(report_table = 'overview', ['weeks', 'campaigns'], [])
                       || if(report_table = 'campaigns', ['position'], [])
                       || if(report_table IN ('campaigns', 'segments'),
                             ['assignment_share_pct', 'conversion_share_pct'], [])) AS figure
         FROM wide
     )
SELECT report_table,
       row_key,
       coalesce(row_label, '-') AS row_label,
       figure,
       coalesce(CASE figure
           WHEN 'assignments' THEN printf('%d', assignments)
           WHEN 'conversions' THEN printf('%d', conversions)
           WHEN 'weeks' THEN printf('%d', weeks)
           WHEN 'campaigns' THEN printf('%d', campaigns)
           WHEN 'position' THEN printf('%d', position)
           WHEN 'conversion_pct' THEN printf('%.1f', conversion_pct)
           WHEN 'assignment_share_pct' THEN printf('%.1f', assignment_share_pct)
           WHEN 'conversion_share_pct' THEN printf('%.1f', conversion_share_pct)
           WHEN 'lift' THEN printf('%.1f', lift)
           WHEN 'correlation' THEN printf('%.3f', correlation)
       END, '-') AS cell_text
FROM figures
