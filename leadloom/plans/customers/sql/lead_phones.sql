SELECT element_id AS lead_id, contact_value AS phone
FROM contact_points
WHERE entity_id = 'LEAD' AND type_id = 'PHONE'
