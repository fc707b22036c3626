SELECT deal_id,
       stage_id,
       entered_at,
       max(stage_sort) OVER deal AS furthest_sort,
       stage_sort < max(stage_sort) OVER deal AS fell_back,
       count(*) OVER deal AS entries
FROM {{funnel_entries}}
WHERE entered_at IS NOT NULL
WINDOW deal AS (PARTITION BY deal_id)
QUALIFY row_number() OVER (deal ORDER BY entered_at DESC, history_id DESC) = 1
