SELECT deal_id,
       min(entered_at) FILTER (WHERE stage_sort >= 30) AS l1,
       min(entered_at) FILTER (WHERE stage_sort >= 40) AS l2,
       min(entered_at) FILTER (WHERE stage_sort >= 50) AS l3,
       min(entered_at) FILTER (WHERE stage_sort >= 60) AS l4,
       min(entered_at) FILTER (WHERE stage_sort >= 70) AS l5,
       min(entered_at) FILTER (WHERE stage_sort >= 80) AS l6,
       min(entered_at) FILTER (WHERE stage_sort >= 90) AS l7,
       min(entered_at) FILTER (WHERE stage_sort >= 100) AS l8,
       max(stage_sort) AS furthest_sort,
       count(*) AS entries
FROM {{funnel_entries}}
GROUP BY deal_id
