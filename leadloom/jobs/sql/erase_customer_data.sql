WITH owned AS (
    SELECT DISTINCT entity_id || element_id AS owner, contact_value AS phone
    FROM contact_points
    WHERE entity_id IN ('LEAD', 'CONTACT') AND element_id IS NOT NULL AND type_id = 'PHONE'
), requesters AS (
    SELECT 'LEAD' || lead_id AS owner FROM leads WHERE failure_reason = 'Asked us not to call'
), requested AS (
    SELECT phone FROM owned
    WHERE phone <> '0000000000'
    GROUP BY phone
    HAVING count(*) <= 20 AND bool_or(owner IN (FROM requesters))
), affected AS (
    SELECT owner FROM owned WHERE phone IN (FROM requested) UNION FROM requesters
), cells (table_name, column_name, content, phone, owner) AS (
    SELECT 'leads', 'full_name', full_name, NULL, 'LEAD' || lead_id FROM leads
    UNION ALL SELECT 'leads', 'failure_reason', failure_reason, NULL, 'LEAD' || lead_id FROM leads
    UNION ALL SELECT 'contact_points', 'contact_value', contact_value, contact_value,
        entity_id || element_id FROM contact_points
    UNION ALL SELECT 'purchases', 'phone', phone, phone, 'CONTACT' || contact_id FROM purchases
    UNION ALL SELECT 'purchases', 'customer_name', customer_name, phone, 'CONTACT' || contact_id
        FROM purchases
    UNION ALL SELECT 'shipments', 'phone', phone, phone, 'CONTACT' || contact_id FROM shipments
    UNION ALL SELECT 'audience', 'phone', phone, phone, NULL FROM audience
    UNION ALL SELECT 'report_rows', 'phone', phone, phone, NULL FROM report_rows
    UNION ALL SELECT 'control_groups', 'phone', phone, phone, NULL FROM control_groups
    UNION ALL SELECT 'call_lists', 'phone', phone, phone, NULL FROM call_lists
    UNION ALL SELECT 'call_log', 'phone', phone, phone, NULL FROM call_log
), treated (table_name, column_name) AS (
    VALUES ('leads', 'full_name'), ('leads', 'failure_reason'), ('contact_points', 'contact_value'),
        ('purchases', 'phone'), ('purchases', 'customer_name'), ('shipments', 'phone'),
        ('audience', 'phone'), ('report_rows', 'phone'), ('control_groups', 'phone'),
        ('call_lists', 'phone'), ('call_log', 'phone')
)
SELECT
    table_name,
    column_name,
    count(is_erased) AS row_count,
    count(content) FILTER (is_erased) AS erased_values,
    count(content) FILTER (NOT is_erased) AS remaining_values
FROM treated
LEFT JOIN (
    SELECT *, (phone IN (FROM requested) OR owner IN (FROM affected)) IS TRUE AS is_erased
    FROM cells
) USING (table_name, column_name)
GROUP BY table_name, column_name
