WITH buyers AS (
    SELECT phone,
           max(product_rank) AS product_groups,
           if(max(product_rank) >= 2, 'isbuy_2sp', 'isbuy') AS buyer_type,
           if(arg_min(product_rank, recency_rank) >= 2, 'isbuy_2sp', 'isbuy') AS ranked_buyer_type
    FROM {{ranked_orders}}
    WHERE phone IS NOT NULL
    GROUP BY phone
)
SELECT *, buyer_type <> ranked_buyer_type AS differs FROM buyers
