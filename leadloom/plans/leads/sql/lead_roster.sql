SELECT lead_id, full_name, created_at, status_id,
       row_number() OVER (PARTITION BY phone ORDER BY created_at DESC NULLS FIRST, lead_id DESC)
           AS recency_rank,
       level2, level3, campaign_name, phone, sub_status, failure_reason, campaign_id, distributor,
       call_count, distributed_at, student_class
FROM leads
JOIN campaigns USING (campaign_id)
LEFT JOIN {{lead_phones}} USING (lead_id)
WHERE level2 = 'Partner Demo'
