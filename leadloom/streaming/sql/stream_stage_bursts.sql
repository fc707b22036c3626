WITH marked AS (
         SELECT *, entered_at > lag(entered_at) OVER w + INTERVAL 30 MINUTE AS after_gap
         FROM {{stage_entries}}
         WINDOW w AS (PARTITION BY deal_id ORDER BY entered_at, history_id)
     ),
     numbered AS (
         SELECT *, count(*) FILTER (WHERE after_gap) OVER w AS burst
         FROM marked
         WINDOW w AS (PARTITION BY deal_id ORDER BY entered_at, history_id)
     )
SELECT deal_id,
       min(entered_at) AS started_at,
       max(entered_at) AS ended_at,
       count(*) AS entries,
       count(DISTINCT stage_id) AS stages
FROM numbered
GROUP BY deal_id, burst
HAVING count(*) >= 3
