SELECT phone,
       lead_id,
       lag(lead_id) OVER w AS previous_lead_id,
       date_sub('second', lag(created_at) OVER w, created_at) AS gap_seconds,
       coalesce(lag(campaign_id) OVER w = campaign_id, false) AS same_campaign
FROM leads JOIN (SELECT DISTINCT * FROM {{lead_phones}}) USING (lead_id)
WHERE phone IS NOT NULL AND created_at IS NOT NULL
WINDOW w AS (PARTITION BY phone ORDER BY created_at, lead_id)
QUALIFY created_at <= lag(created_at) OVER w + INTERVAL 720 HOUR
