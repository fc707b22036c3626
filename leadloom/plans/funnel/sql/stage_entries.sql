SELECT * FROM stage_history
WHERE deal_id IS NOT NULL AND stage_id IS NOT NULL AND entered_at IS NOT NULL
