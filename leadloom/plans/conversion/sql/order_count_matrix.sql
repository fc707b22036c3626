WITH cells AS (
    SELECT campaign_name,
           'w_' || strftime(week, '%Y%m%d') AS week_column,
           conversions,
           CAST(sum(conversions) OVER (PARTITION BY campaign_name) AS BIGINT) AS total
    FROM {{campaign_week_conversion}}
)
SELECT *, dense_rank() OVER (ORDER BY total DESC, campaign_name) AS position FROM cells
