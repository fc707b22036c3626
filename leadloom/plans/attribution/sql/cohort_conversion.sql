SELECT week,
       campaign_name,
       count(*) AS assignments,
       count(*) FILTER (WHERE ordered_at < week + 7) AS converted_w0,
       count(*) FILTER (WHERE ordered_at < week + 14) AS converted_w1,
       count(*) FILTER (WHERE ordered_at < week + 21) AS converted_w2,
       count(*) FILTER (WHERE ordered_at < week + 21) / count(*) * 100 AS cohort_pct
FROM {{assignments_with_next_order}}
GROUP BY week, campaign_name
