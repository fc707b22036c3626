WITH spans AS (
         SELECT deal_id,
                stage_id,
                entered_at,
                lead(entered_at) OVER (PARTITION BY deal_id ORDER BY entered_at, history_id)
                    AS left_at
         FROM {{stage_entries}}
     ),
     mondays AS (
         SELECT CAST(unnest(generate_series(
                    date_trunc('week', min(entered_at)), max(entered_at), INTERVAL 7 DAY
                )) AS DATE) AS week
         FROM spans
     ),
     standing AS (
         SELECT week, stage_id, lag(stage_id) OVER (PARTITION BY deal_id ORDER BY week) AS earlier
         FROM spans
         JOIN mondays ON entered_at < week + 7 AND coalesce(left_at, 'infinity') >= week + 7
     )
SELECT week,
       stage_id,
       count(*) AS deals,
       count(*) FILTER (WHERE earlier IS DISTINCT FROM stage_id) AS arrived
FROM standing
GROUP BY week, stage_id
