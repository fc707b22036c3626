WITH past AS (
         SELECT campaign_name,
                count(*) AS n,
                count(*) FILTER (WHERE ordered_at <= happened_at + INTERVAL 336 HOUR) AS ordered
         FROM {{assignments_with_next_order}}
         WHERE phone <> '0000000000'
           AND happened_at + INTERVAL 336 HOUR
               <= (SELECT max(happened_at) FROM {{dated_report_rows}})
         GROUP BY campaign_name
     ),
     listed AS (
         SELECT campaign_mapped,
                count(*) AS list_rows,
                count(*) FILTER (WHERE phone <> '0000000000') AS callable_rows
         FROM {{route_audience}}
         GROUP BY campaign_mapped
     )
SELECT campaign_mapped,
       EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_name = campaign_mapped)
           AS campaign_exists,
       list_rows,
       callable_rows,
       coalesce(n, 0) AS past_handouts,
       ordered / n * callable_rows AS expected_orders
FROM listed LEFT JOIN past ON past.campaign_name = campaign_mapped
