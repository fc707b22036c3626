SELECT CAST(3 - grouping(level2) - grouping(level3) - grouping(campaign_name) AS INTEGER) AS depth,
       level2,
       level3,
       campaign_name,
       count(*) AS shipments,
       count(DISTINCT phone) AS buyers,
       CAST(sum(freeze_price) AS DECIMAL(28, 2)) AS revenue
FROM {{paid_shipments}} LEFT JOIN campaigns USING (campaign_id)
GROUP BY ROLLUP (level2, level3, campaign_name)
HAVING count(*) > 0
