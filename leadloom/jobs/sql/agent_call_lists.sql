WITH period AS (
    SELECT TIMESTAMP '2025-07-01 06:00:00' AS ends, ends - INTERVAL 720 HOUR AS begins
), listed AS (
    SELECT row_id, phone, campaign_mapped,
        (campaign_mapped IS NOT NULL AND phone NOT IN ('', '0000000000')) IS TRUE AS usable
    FROM {{route_audience}}
), decided AS (
    SELECT row_id, phone, campaign_mapped, CASE
        WHEN NOT usable THEN 'unusable'
        WHEN row_id > min(row_id) OVER (PARTITION BY phone, usable) THEN 'repeat'
        WHEN phone IN (
            SELECT phone FROM control_groups, period
            WHERE held_back AND drawn_at BETWEEN begins AND ends
        ) THEN 'held_back'
        WHEN phone IN (
            SELECT phone FROM report_rows, period
            WHERE sheet = 'assignments' AND happened_at BETWEEN begins AND ends
        ) THEN 'recently_called'
        ELSE 'call'
    END AS decision
    FROM listed
), agents AS (
    SELECT list(DISTINCT agent_id ORDER BY agent_id) AS ids
    FROM leads, period
    WHERE agent_id IS NOT NULL AND distributed_at BETWEEN begins AND ends
)
SELECT decided.*, CASE WHEN decision = 'call' THEN ids[
    (row_number() OVER (PARTITION BY decision ORDER BY campaign_mapped, row_id) - 1) % len(ids) + 1
] END AS agent_id
FROM decided, agents
