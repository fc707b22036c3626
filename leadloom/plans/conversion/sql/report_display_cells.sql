WITH cells AS (
         SELECT *, assignments / nullif(sum(assignments) OVER (PARTITION BY week), 0) * 100 AS mix
         FROM {{campaign_week_conversion}}
     ),
     texts AS (
         SELECT 'mix' AS matrix, campaign_name, week, mix AS amount, printf('%.1f', mix) AS shown
         FROM cells
         UNION ALL
         SELECT 'rate', campaign_name, week, conversion_pct, printf('%.1f', conversion_pct)
         FROM cells
         UNION ALL
         SELECT 'orders', campaign_name, week, conversions, CAST(conversions AS VARCHAR) FROM cells
     )
SELECT matrix,
       campaign_name,
       week,
       substring(short_name, 1, 35) AS row_label,
       strftime(week, '%d/%m') AS week_label,
       CASE WHEN amount > 0 THEN shown ELSE '-' END AS cell_text
FROM texts JOIN {{campaign_conversion}} USING (campaign_name)
