WITH classified AS {{classified_audience}},
     counts AS (
         SELECT 'stage_class' AS dimension, stage_class AS label, count(*) AS row_count
         FROM classified GROUP BY stage_class
         UNION ALL
         SELECT 'buyer_type', buyer_type, count(*) FROM classified GROUP BY buyer_type
     )
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY row_count DESC, label) AS position
FROM counts
