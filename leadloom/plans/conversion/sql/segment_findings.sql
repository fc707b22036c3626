WITH series AS (
    SELECT count(*) AS weeks,
           CASE WHEN count(*) < 2 THEN 0
                WHEN count(DISTINCT nobuy_share_pct) > 1 AND count(DISTINCT conversion_pct) > 1
                THEN corr(nobuy_share_pct, conversion_pct)
           END AS correlation
    FROM {{weekly_segment_share}}
)
SELECT *,
       CASE WHEN correlation IS NULL THEN 'undefined'
            WHEN abs(correlation) < 0.1 THEN 'none'
            WHEN correlation < 0 THEN 'negative'
            ELSE 'positive'
       END AS verdict,
       (SELECT max(conversion_pct) FILTER (WHERE segment = 'isbuy')
               / nullif(max(conversion_pct) FILTER (WHERE segment = 'nobuy'), 0)
        FROM {{segment_conversion}}) AS lift
FROM series
