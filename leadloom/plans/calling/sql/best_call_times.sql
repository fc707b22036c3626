WITH tries AS (
    SELECT started_at, result, CASE
        WHEN (started_at <= lag(started_at) OVER series + INTERVAL 336 HOUR) IS NOT TRUE
            THEN 'first'
        WHEN lag(result) OVER series = 'answered' THEN 'follow_up'
        ELSE 'retry'
    END AS attempt
    FROM call_log
    WHERE started_at IS NOT NULL AND phone <> '0000000000'
    WINDOW series AS (PARTITION BY phone ORDER BY started_at, call_id)
)
SELECT
    isodow(started_at)::INTEGER AS weekday,
    hour(started_at)::INTEGER AS hour,
    attempt,
    count(*) AS calls,
    count(*) FILTER (result = 'answered') AS answered,
    answered / calls * 100 AS answer_pct
FROM tries
GROUP BY 1, 2, 3
