SELECT * FROM {{freeze_shipments_merge}} WHERE freeze_price > 0
