WITH shares AS (
         SELECT campaign_name,
                'w_' || strftime(week, '%Y%m%d') AS week_column,
                assignments,
                assignments / nullif(sum(assignments) OVER (PARTITION BY week), 0) * 100
                    AS share_pct
         FROM {{campaign_week_conversion}}
     ),
     means AS (
         SELECT campaign_name,
                avg(share_pct) AS mean_share_pct,
                row_number() OVER (ORDER BY round(avg(share_pct), 6) DESC, campaign_name)
                    AS position
         FROM shares
         GROUP BY campaign_name
     )
SELECT * FROM shares JOIN means USING (campaign_name)
