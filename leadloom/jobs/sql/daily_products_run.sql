WITH counts(product, row_count) AS (
    SELECT 'deal_stage_by_phone', count(*) FROM {{deal_stage_by_phone}}
    UNION ALL SELECT 'purchase_status_by_phone', count(*) FROM {{purchase_status_by_phone}}
    UNION ALL SELECT 'lead_roster', count(*) FROM {{lead_roster}}
    UNION ALL SELECT 'campaign_shipments_export', count(*) FROM {{campaign_shipments_export}}
    UNION ALL SELECT 'route_audience', count(*) FROM {{route_audience}}
    UNION ALL SELECT 'conversion_report', count(*) FROM {{conversion_report}}
)
SELECT product, '20250701_060000' AS run_stamp, row_count FROM counts
