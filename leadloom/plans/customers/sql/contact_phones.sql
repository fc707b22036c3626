SELECT element_id AS contact_id, contact_value AS phone
FROM contact_points
WHERE entity_id = 'CONTACT' AND type_id = 'PHONE'
