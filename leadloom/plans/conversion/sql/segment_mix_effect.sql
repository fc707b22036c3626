WITH tagged AS (
         SELECT week,
                sheet = 'assignments' AS handed_out,
                coalesce(contains(lower(campaign_name), 'nobuy'), false) AS nobuy
         FROM {{dated_report_rows}}
     ),
     counts AS (
         SELECT week,
                count(*) FILTER (WHERE handed_out AND nobuy) AS a1,
                count(*) FILTER (WHERE handed_out AND NOT nobuy) AS a2,
                count(*) FILTER (WHERE NOT handed_out AND nobuy) AS c1,
                count(*) FILTER (WHERE NOT handed_out AND NOT nobuy) AS c2
         FROM tagged
         GROUP BY week
     ),
     rates AS (
         SELECT week,
                a1 / (a1 + a2) AS s,
                c1 / a1 * 100 - c2 / a2 * 100 AS gap,
                (c1 + c2) / (a1 + a2) * 100 AS conversion_pct
         FROM counts
         WHERE a1 > 0 AND a2 > 0
     ),
     steps AS (
         SELECT week,
                lag(week) OVER w AS previous_week,
                conversion_pct,
                conversion_pct - lag(conversion_pct) OVER w AS moved,
                (s - lag(s) OVER w) * (gap + lag(gap) OVER w) / 2 AS mix
         FROM rates
         WINDOW w AS (ORDER BY week)
     )
SELECT week,
       previous_week,
       conversion_pct,
       if(abs(moved) <= 1e-9, 0, moved) AS change_pts,
       if(abs(mix) <= 1e-9, 0, mix) AS mix_effect_pts,
       if(abs(moved - mix) <= 1e-9, 0, moved - mix) AS rate_effect_pts
FROM steps
WHERE previous_week IS NOT NULL
