WITH versions AS (
    SELECT * FROM shipments
    WHERE shipment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id
        ORDER BY shipment_modified_date DESC NULLS LAST, table_source DESC NULLS LAST,
            freeze_price DESC NULLS LAST, current_order_date DESC NULLS LAST,
            order_id DESC NULLS LAST, campaign_id DESC NULLS LAST, phone DESC NULLS LAST,
            order_date DESC NULLS LAST, current_price DESC NULLS LAST
    ) = 1
), paid AS (
    SELECT
        date_trunc('month', order_date)::DATE AS was,
        date_trunc('month', current_order_date)::DATE AS now,
        freeze_price::DECIMAL(28, 2) AS frozen,
        coalesce(current_price, freeze_price)::DECIMAL(28, 2) AS price
    FROM versions
    WHERE freeze_price > 0
), booked AS (
    SELECT *, month IS NOT DISTINCT FROM was AS is_old, month IS NOT DISTINCT FROM now AS is_new
    FROM (SELECT was AS month FROM paid UNION SELECT now FROM paid), paid
)
SELECT
    month,
    sum(if(is_old, frozen, 0))::DECIMAL(28, 2) AS frozen_revenue,
    sum(if(is_old AND NOT is_new, frozen, 0))::DECIMAL(28, 2) AS moved_out,
    sum(if(is_new AND NOT is_old, frozen, 0))::DECIMAL(28, 2) AS moved_in,
    sum(if(is_new, price - frozen, 0))::DECIMAL(28, 2) AS repriced,
    sum(if(is_new, price, 0))::DECIMAL(28, 2) AS current_revenue
FROM booked
GROUP BY month
