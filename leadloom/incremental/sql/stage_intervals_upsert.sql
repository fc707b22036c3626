WITH marked AS (
         SELECT *, lag(stage_id) OVER w IS DISTINCT FROM stage_id AS arrives
         FROM {{stage_entries}}
         WINDOW w AS (PARTITION BY deal_id ORDER BY entered_at, history_id)
     ),
     numbered AS (
         SELECT *, count(*) FILTER (WHERE arrives) OVER w AS stay_no
         FROM marked
         WINDOW w AS (PARTITION BY deal_id ORDER BY entered_at, history_id)
     )
SELECT deal_id,
       stay_no,
       stage_id,
       min(entered_at) AS valid_from,
       lead(min(entered_at)) OVER (PARTITION BY deal_id ORDER BY stay_no) AS valid_to,
       stay_no = max(stay_no) OVER (PARTITION BY deal_id) AS is_current,
       count(*) AS entries
FROM numbered
GROUP BY deal_id, stay_no, stage_id
