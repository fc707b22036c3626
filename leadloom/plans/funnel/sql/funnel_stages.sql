SELECT * FROM stages
WHERE category_id = 11 AND entity_id LIKE 'DEAL_STAGE%' AND stage_sort BETWEEN 20 AND 100
