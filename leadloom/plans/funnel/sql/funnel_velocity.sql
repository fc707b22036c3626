WITH families AS (
         SELECT level2,
                [list(date_sub('second', l1, l2)),
                 list(date_sub('second', l2, l3)),
                 list(date_sub('second', l3, l4)),
                 list(date_sub('second', l4, l5)),
                 list(date_sub('second', l5, l6)),
                 list(date_sub('second', l6, l7)),
                 list(date_sub('second', l7, l8))] AS steps
         FROM {{family_milestones}}
         GROUP BY level2
     ),
     durations AS (
         SELECT level2,
                CAST(unnest(range(2, 9)) AS INTEGER) AS funnel_level,
                list_sort(unnest(steps), 'ASC', 'NULLS LAST') AS sorted
         FROM families
     )
SELECT level2,
       funnel_level,
       list_count(sorted) AS deals,
       list_avg(sorted) AS mean_seconds,
       sorted[(list_count(sorted) + 1) // 2] AS median_seconds,
       sorted[(9 * list_count(sorted) + 9) // 10] AS p90_seconds
FROM durations
WHERE list_count(sorted) > 0
