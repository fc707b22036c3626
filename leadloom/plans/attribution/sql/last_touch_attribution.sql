SELECT c.row_id,
       a.row_id AS assignment_row_id,
       a.campaign_name AS credited_campaign,
       CAST(date_diff('day', a.happened_at, c.happened_at) AS INTEGER) AS lag_days,
       coalesce(a.campaign_name = c.campaign_name, false) AS same_campaign
FROM {{conversions}} c
LEFT JOIN {{assignments}} a ON a.phone = c.phone AND a.happened_at <= c.happened_at
QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY a.happened_at DESC, a.row_id DESC) = 1
