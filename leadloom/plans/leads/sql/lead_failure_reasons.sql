WITH reasons AS (
    SELECT campaign_id,
           campaign_name,
           lower(trim(regexp_replace(
               regexp_replace(failure_reason, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'),
               '[\t-\r\x85\pZ]+', ' ', 'g'
           ))) AS reason
    FROM leads JOIN campaigns USING (campaign_id)
)
SELECT campaign_id,
       campaign_name,
       row_number() OVER (PARTITION BY campaign_id ORDER BY count(*) DESC, reason) AS position,
       reason,
       count(*) AS leads,
       count(*) / sum(count(*)) OVER (PARTITION BY campaign_id) * 100 AS share_pct
FROM reasons
WHERE reason <> ''
GROUP BY campaign_id, campaign_name, reason
QUALIFY position <= 5
