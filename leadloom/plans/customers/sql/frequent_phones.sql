WITH pool AS (
    SELECT phone FROM purchases
    UNION ALL SELECT phone FROM shipments
    UNION ALL SELECT phone FROM audience
    UNION ALL SELECT phone FROM report_rows
    UNION ALL SELECT contact_value FROM contact_points WHERE type_id = 'PHONE'
)
SELECT phone, count(*) AS approx_count, (SELECT count(phone) FROM pool) AS total_rows
FROM pool
WHERE phone IS NOT NULL
GROUP BY phone
HAVING count(*) * 2000 >= (SELECT count(phone) FROM pool)
