SELECT distributor,
       CASE WHEN distributed_at IS NULL THEN 'not_handed_out'
            WHEN distributed_at > created_at + INTERVAL 24 HOUR THEN 'later'
            WHEN distributed_at >= created_at THEN 'within_24h'
            ELSE 'unknown'
       END AS speed,
       count(*) AS leads,
       count(*) FILTER (WHERE status_id = 'CONVERTED') AS converted,
       count(*) FILTER (WHERE status_id = 'CONVERTED') / count(*) * 100 AS conversion_pct,
       count(*) / sum(count(*)) OVER (PARTITION BY distributor) * 100 AS share_pct
FROM leads
GROUP BY distributor, speed
