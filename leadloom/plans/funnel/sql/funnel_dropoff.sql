WITH levels AS (
         SELECT level2, furthest_sort, CAST(unnest(range(1, 9)) AS INTEGER) AS funnel_level
         FROM {{family_milestones}}
     ),
     counts AS (
         SELECT level2,
                funnel_level,
                count(*) AS deals,
                count(*) FILTER (WHERE furthest_sort >= 20 + 10 * funnel_level) AS reached,
                count(*) FILTER (WHERE furthest_sort >= 10 + 10 * funnel_level) AS entered
         FROM levels
         GROUP BY ALL
     )
SELECT level2, funnel_level, deals, reached,
       entered - reached AS dropped,
       coalesce(reached / nullif(entered, 0) * 100, 0) AS step_pct
FROM counts
