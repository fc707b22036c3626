WITH cells AS {{campaign_week_conversion}},
     ranks AS (
         SELECT campaign_name,
                row_number() OVER (ORDER BY round(sum(conversion_pct), 6) DESC, campaign_name)
                    AS position
         FROM cells
         GROUP BY campaign_name
     )
SELECT campaign_name, 'w_' || strftime(week, '%Y%m%d') AS week_column, conversion_pct, position
FROM cells JOIN ranks USING (campaign_name)
