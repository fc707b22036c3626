SELECT *, CAST(date_trunc('week', happened_at) AS DATE) AS week
FROM report_rows
WHERE happened_at IS NOT NULL AND sheet IN ('assignments', 'conversions')
