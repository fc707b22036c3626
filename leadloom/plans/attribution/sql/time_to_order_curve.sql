WITH cases AS (
         SELECT segment,
                ordered_at IS NOT NULL AS has_order,
                date_diff('day', happened_at,
                    coalesce(ordered_at, (SELECT max(happened_at) FROM {{dated_report_rows}})))
                    AS duration
         FROM {{assignments_with_next_order}}
         JOIN (VALUES ('nobuy'), ('isbuy')) words(segment)
           ON contains(lower(campaign_name), segment)
         WHERE phone IS NOT NULL
     ),
     lags AS (
         SELECT segment, duration, count(*) AS ordered FROM cases WHERE has_order GROUP BY ALL
     ),
     steps AS (
         SELECT l.segment, CAST(l.duration AS INTEGER) AS lag_days, count(*) AS at_risk, ordered
         FROM lags l JOIN cases c ON c.segment = l.segment AND c.duration >= l.duration
         GROUP BY ALL
     )
SELECT *,
       1 - product(1 - ordered / at_risk) OVER (PARTITION BY segment ORDER BY lag_days)
           AS ordered_share
FROM steps
