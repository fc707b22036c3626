WITH RECURSIVE
    points AS (
        SELECT {'entity': entity_id, 'id': element_id} AS holder, type_id, contact_value
        FROM contact_points
        WHERE entity_id IN ('CONTACT', 'LEAD') AND element_id IS NOT NULL
    ),
    shared AS (
        SELECT holder,
               min(holder) OVER (
                   PARTITION BY type_id,
                       if(type_id = 'EMAIL', lower(trim(contact_value, ' ')), contact_value)
               ) AS hub
        FROM points
        WHERE type_id IN ('PHONE', 'EMAIL')
          AND trim(contact_value, ' ') <> ''
          AND contact_value <> '0000000000'
    ),
    edges AS (SELECT holder AS a, hub AS b FROM shared UNION SELECT hub, holder FROM shared),
    reach(holder, other) AS (
        SELECT holder, holder FROM points
        UNION
        SELECT holder, b FROM reach JOIN edges ON a = other
    )
SELECT holder.entity AS entity_id,
       holder.id AS element_id,
       min(other).entity AS root_entity,
       min(other).id AS root_id,
       count(*) AS cluster_size
FROM reach
GROUP BY holder
