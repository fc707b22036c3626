WITH steps AS (
    SELECT deal_id,
           stage_id AS from_stage,
           lead(stage_id) OVER w AS to_stage,
           date_sub('second', entered_at, lead(entered_at) OVER w) AS duration
    FROM {{stage_entries}}
    WINDOW w AS (PARTITION BY deal_id ORDER BY entered_at, history_id)
)
SELECT from_stage,
       to_stage,
       count(*) AS moves,
       count(DISTINCT deal_id) AS deals,
       count(*) / sum(count(*)) OVER (PARTITION BY from_stage) * 100 AS share_pct,
       avg(duration) AS mean_seconds
FROM steps
WHERE to_stage IS NOT NULL
GROUP BY from_stage, to_stage
