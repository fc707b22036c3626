WITH open_deals AS (
    SELECT deal_id,
           contact_id,
           stage_id,
           coalesce((SELECT max(entered_at) FROM stage_history h WHERE h.deal_id = d.deal_id),
                    created_at) AS last_moved_at
    FROM deals d
    WHERE category_id = 11
      AND stage_id IN (SELECT status_id FROM {{funnel_stages}} WHERE stage_sort < 100)
)
SELECT *, CAST(DATE '2025-07-01' - CAST(last_moved_at AS DATE) AS INTEGER) AS idle_days
FROM open_deals
WHERE idle_days >= 14
