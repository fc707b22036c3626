SELECT week, sheet, campaign_name, count(*) AS row_count, count(DISTINCT phone) AS phones
FROM {{dated_report_rows}}
GROUP BY ALL
