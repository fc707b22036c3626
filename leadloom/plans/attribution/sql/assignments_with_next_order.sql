SELECT a.*, c.row_id AS conversion_row_id, c.happened_at AS ordered_at
FROM {{assignments}} a
LEFT JOIN {{conversions}} c ON a.phone = c.phone AND c.happened_at >= a.happened_at
QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY c.happened_at, c.row_id) = 1
