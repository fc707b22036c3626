WITH plain AS (
         SELECT lead_id,
                replace(strip_accents(lower(
                    regexp_replace(full_name, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g')
                )), 'đ', 'd') AS unaccented
         FROM leads
     ),
     numbers AS (
         SELECT trim(regexp_replace(unaccented, '[\t-\r\x85\pZ]+', ' ', 'g')) AS name_key,
                phone,
                count(DISTINCT lead_id) AS n
         FROM plain JOIN {{lead_phones}} USING (lead_id)
         WHERE regexp_full_match(phone, '[0-9]{10}')
         GROUP BY ALL
     )
SELECT a.name_key,
       a.phone AS phone_a,
       b.phone AS phone_b,
       CAST([i FOR i IN range(1, 11) IF a.phone[i] <> b.phone[i]][1] AS INTEGER) AS digit_no,
       a.n AS leads_a,
       b.n AS leads_b
FROM numbers a JOIN numbers b ON a.name_key = b.name_key AND a.phone < b.phone
WHERE a.name_key <> '' AND hamming(a.phone, b.phone) = 1
