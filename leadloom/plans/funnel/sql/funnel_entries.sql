SELECT h.history_id, h.deal_id, h.stage_id, h.entered_at, max(s.stage_sort) AS stage_sort
FROM stage_history h
JOIN deals d ON d.deal_id = h.deal_id AND d.category_id = 11
JOIN {{funnel_stages}} s ON s.status_id = h.stage_id
GROUP BY ALL
