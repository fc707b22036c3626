WITH paid AS (
         SELECT DISTINCT deal_id AS paid_deal
         FROM deals JOIN shipments USING (shipment_id)
         WHERE freeze_price > 0
     ),
     cards AS (
         SELECT agent_id,
                CAST(date_trunc('month', created_at) AS DATE) AS month,
                min(agent_login) AS agent_login,
                count(*) AS leads,
                count(*) FILTER (WHERE status_id = 'CONVERTED') AS converted,
                CAST(sum(coalesce(call_count, 0)) AS BIGINT) AS calls,
                count(paid_deal) AS paid_leads,
                count(paid_deal) / count(*) * 100 AS paid_pct
         FROM leads LEFT JOIN paid ON paid_deal = deal_id
         WHERE agent_id IS NOT NULL AND created_at IS NOT NULL
         GROUP BY 1, 2
     )
SELECT *, rank() OVER (PARTITION BY month ORDER BY paid_leads DESC) AS month_rank FROM cards
