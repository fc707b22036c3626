WITH frozen_rows AS (SELECT * FROM shipments WHERE table_source = 'FREEZE'),
     today_rows AS (SELECT * FROM shipments WHERE table_source <> 'FREEZE'),
     f AS (WITH shipments AS (SELECT * FROM frozen_rows) SELECT * FROM {{freeze_shipments_merge}}),
     t AS (WITH shipments AS (SELECT * FROM today_rows) SELECT * FROM {{freeze_shipments_merge}}),
     merged AS {{freeze_shipments_merge}},
     compared AS (
         SELECT shipment_id,
                f.table_source IS NULL AS is_new,
                merged.table_source = 'FREEZE' AS is_stale,
                if(t.freeze_price IS DISTINCT FROM f.freeze_price, ['freeze_price'], [])
                || if(t.current_order_date IS DISTINCT FROM f.current_order_date,
                      ['current_order_date'], [])
                || if(t.order_id IS DISTINCT FROM f.order_id, ['order_id'], [])
                || if(t.campaign_id IS DISTINCT FROM f.campaign_id, ['campaign_id'], [])
                || if(t.phone IS DISTINCT FROM f.phone, ['phone'], []) AS differing,
                if(merged.freeze_price > 0, merged.freeze_price, 0)
                - if(f.freeze_price > 0, f.freeze_price, 0) AS gain
         FROM t JOIN merged USING (shipment_id) LEFT JOIN f USING (shipment_id)
     )
SELECT shipment_id,
       CASE WHEN is_new THEN 'new'
            WHEN is_stale THEN 'stale'
            WHEN len(differing) > 0 THEN 'updated'
            ELSE 'unchanged'
       END AS change,
       if(is_new, [], differing) AS changed_columns,
       CAST(gain AS DECIMAL(19, 2)) AS revenue_change
FROM compared
