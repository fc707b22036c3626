WITH dealt AS (
    SELECT * FROM call_lists WHERE COLUMNS(*) IS NOT NULL AND decision = 'call'
), own_calls AS (
    SELECT d.row_id, c.result
    FROM call_log AS c JOIN dealt AS d
        ON c.phone = d.phone AND started_at BETWEEN dealt_at AND dealt_at + INTERVAL 336 HOUR
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY dealt_at DESC, d.row_id) = 1
        AND c.agent_id = d.agent_id
), own_orders AS (
    SELECT d.row_id, o.price
    FROM {{qualifying_orders}} AS o JOIN dealt AS d
        ON o.phone = d.phone AND order_date BETWEEN dealt_at AND dealt_at + INTERVAL 336 HOUR
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY dealt_at DESC, d.row_id) = 1
)
SELECT
    agent_id,
    campaign_mapped,
    count(*) AS dealt,
    count(c.made) AS called,
    count(*) FILTER (c.answered) AS reached,
    count(o.placed) AS ordered,
    coalesce(sum(c.made), 0)::BIGINT AS calls,
    coalesce(sum(o.placed), 0)::BIGINT AS orders,
    coalesce(sum(o.paid), 0)::DECIMAL(28, 2) AS revenue,
    count(o.placed) / count(*) * 100 AS order_pct
FROM dealt
LEFT JOIN (
    SELECT row_id, count(*) AS made, bool_or(result = 'answered') AS answered
    FROM own_calls GROUP BY row_id
) AS c USING (row_id)
LEFT JOIN (
    SELECT row_id, count(*) AS placed, sum(price) AS paid FROM own_orders GROUP BY row_id
) AS o USING (row_id)
GROUP BY agent_id, campaign_mapped
