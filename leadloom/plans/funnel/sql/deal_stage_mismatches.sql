WITH entries AS {{stage_entries}},
     latest AS (
         SELECT deal_id, stage_id AS logged_stage_id, entered_at AS logged_at
         FROM entries
         QUALIFY row_number() OVER (
             PARTITION BY deal_id ORDER BY entered_at DESC, history_id DESC
         ) = 1
     )
SELECT deal_id,
       stage_id,
       logged_stage_id,
       logged_at,
       CASE WHEN logged_at IS NULL THEN 'no_log'
            WHEN EXISTS (
                SELECT 1 FROM entries e WHERE e.deal_id = d.deal_id AND e.stage_id = d.stage_id
            ) THEN 'moved_on'
            ELSE 'never_logged'
       END AS finding
FROM deals d LEFT JOIN latest USING (deal_id)
WHERE stage_id IS DISTINCT FROM logged_stage_id
