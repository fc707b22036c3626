SELECT row_id, campaign_name, happened_at AS assigned_at, conversion_row_id, ordered_at
FROM {{assignments_with_next_order}}
WHERE ordered_at <= happened_at + INTERVAL 336 HOUR
