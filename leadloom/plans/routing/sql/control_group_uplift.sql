WITH draws AS (
    SELECT * FROM control_groups
    WHERE drawn_at IS NOT NULL AND campaign_name IS NOT NULL AND held_back IS NOT NULL
        AND phone <> '0000000000'
    QUALIFY row_number() OVER (PARTITION BY campaign_name, phone ORDER BY drawn_at, row_id) = 1
), outcomes AS (
    SELECT
        d.row_id, d.campaign_name, d.held_back,
        bool_or(r.sheet = 'conversions') AS ordered,
        bool_or(r.sheet = 'assignments') AS handed_out
    FROM draws AS d LEFT JOIN report_rows AS r
        ON r.phone = d.phone AND r.happened_at BETWEEN d.drawn_at AND d.drawn_at + INTERVAL 336 HOUR
    GROUP BY ALL
), arms AS (
    SELECT
        campaign_name, held_back,
        count(*) AS n,
        count(*) FILTER (ordered) AS k,
        count(*) FILTER (handed_out) AS handed
    FROM outcomes
    GROUP BY ALL
), limits AS (
    SELECT *,
        k / n AS p,
        (p + 3.8416 / (2 * n)) / (1 + 3.8416 / n) AS middle,
        1.96 * sqrt(p * (1 - p) / n + 3.8416 / (4 * n * n)) / (1 + 3.8416 / n) AS reach
    FROM arms
)
SELECT
    campaign_name,
    coalesce(c.n, 0) AS called_phones,
    coalesce(c.k, 0) AS called_ordered,
    coalesce(h.n, 0) AS held_phones,
    coalesce(h.k, 0) AS held_ordered,
    coalesce(h.handed, 0) AS held_handed_out,
    100 * (c.p - h.p) AS uplift_pts,
    uplift_pts - 100 * sqrt((c.p - c.middle + c.reach) ^ 2 + (h.middle + h.reach - h.p) ^ 2)
        AS lower_pts,
    uplift_pts + 100 * sqrt((c.middle + c.reach - c.p) ^ 2 + (h.p - h.middle + h.reach) ^ 2)
        AS upper_pts,
    uplift_pts * c.n / 100 AS extra_orders
FROM (FROM limits WHERE NOT held_back) AS c
FULL JOIN (FROM limits WHERE held_back) AS h USING (campaign_name)
