WITH sums AS (
    SELECT segment,
           CAST(coalesce(sum(assignments), 0) AS BIGINT) AS assignments,
           CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions
    FROM (VALUES ('nobuy'), ('isbuy')) words(segment)
    LEFT JOIN {{campaign_conversion}} ON contains(lower(campaign_name), segment)
    GROUP BY segment
)
SELECT *,
       coalesce(conversions / nullif(assignments, 0) * 100, 0) AS conversion_pct,
       assignments / (SELECT nullif(count(*), 0) FROM {{assignments}}) * 100
           AS assignment_share_pct,
       conversions / (SELECT nullif(count(*), 0) FROM {{conversions}}) * 100
           AS conversion_share_pct
FROM sums
