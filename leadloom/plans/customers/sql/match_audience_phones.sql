WITH known AS (SELECT phone FROM purchases UNION SELECT phone FROM {{contact_phones}}),
     stripped AS (
         SELECT phone, regexp_replace(regexp_replace(phone, '\.0$', ''), '[^0-9]', '', 'g') AS d
         FROM (SELECT phone FROM known UNION SELECT phone FROM audience)
     ),
     national AS (
         SELECT phone,
                CASE WHEN length(d) = 11 AND d LIKE '84%' THEN '0' || substring(d, 3)
                     WHEN length(d) = 9 AND d NOT LIKE '0%' THEN '0' || d
                     ELSE d
                END AS normal_phone
         FROM stripped
     ),
     forms AS (
         SELECT * FROM national
         WHERE normal_phone LIKE '0_________' AND normal_phone <> '0000000000'
     )
SELECT row_id,
       phone,
       normal_phone,
       CASE WHEN normal_phone IS NULL THEN 'invalid'
            WHEN phone IN (SELECT phone FROM known) THEN 'exact'
            WHEN normal_phone IN (SELECT normal_phone FROM known JOIN forms USING (phone))
            THEN 'normalized'
            ELSE 'unknown'
       END AS match_kind
FROM audience LEFT JOIN forms USING (phone)
