SELECT * FROM {{dated_report_rows}} WHERE sheet = 'conversions'
