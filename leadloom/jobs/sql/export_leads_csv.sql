SELECT lead_id,
       nullif(regexp_replace(full_name, control, '', 'g'), '') AS full_name,
       created_at,
       nullif(regexp_replace(status_id, control, '', 'g'), '') AS status_id,
       nullif(regexp_replace(failure_reason, control, '', 'g'), '') AS failure_reason,
       call_count,
       nullif(regexp_replace(student_class, control, '', 'g'), '') AS student_class
FROM (SELECT *, '[\x00-\x08\x0B\x0C\x0E-\x1F]' AS control FROM leads)
