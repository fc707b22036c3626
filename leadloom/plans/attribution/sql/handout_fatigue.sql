WITH first_orders AS (
         SELECT phone, min(happened_at) AS first_order FROM {{conversions}} GROUP BY phone
     ),
     attempts AS (
         SELECT happened_at + INTERVAL 336 HOUR AS deadline,
                ordered_at,
                least(row_number() OVER (PARTITION BY phone ORDER BY happened_at, row_id), 10)
                    AS attempt,
                coalesce(first_order < happened_at, false) AS had_ordered
         FROM {{assignments_with_next_order}} LEFT JOIN first_orders USING (phone)
         WHERE phone <> '0000000000'
     )
SELECT attempt,
       had_ordered,
       count(*) AS assignments,
       count(*) FILTER (WHERE ordered_at <= deadline) AS ordered,
       count(*) FILTER (WHERE ordered_at <= deadline) / count(*) * 100 AS ordered_pct
FROM attempts
WHERE deadline <= (SELECT max(happened_at) FROM {{dated_report_rows}})
GROUP BY attempt, had_ordered
