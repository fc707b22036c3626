SELECT DISTINCT deal_id, phone, stage_id, level2, CAST(created_at AS DATE) AS created_day,
       l1, l2, l3, l4, l5, l6, l7, l8, furthest_sort
FROM {{family_milestones}} LEFT JOIN {{contact_phones}} USING (contact_id)
