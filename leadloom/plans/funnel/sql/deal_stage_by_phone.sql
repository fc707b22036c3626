SELECT phone, deal_id, furthest_sort AS stage_sort, stage_name
FROM {{family_milestones}}
JOIN {{contact_phones}} USING (contact_id)
JOIN {{funnel_stages}} s ON s.stage_sort = furthest_sort
WHERE phone IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY phone ORDER BY created_at DESC NULLS FIRST, deal_id DESC, stage_name NULLS LAST
) = 1
