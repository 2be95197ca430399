SELECT emp_id, ingest_ts,
       CASE WHEN length(ssn_digits) = 9 THEN '***-**-' || right(ssn_digits, 4)
            WHEN ssn IS NOT NULL THEN '***' END AS masked_ssn,
       CASE WHEN regexp_full_match(address, '[^@]+@[^@]+') THEN '***@' || lower(split_part(address, '@', 2))
            WHEN email IS NOT NULL THEN '***' END AS masked_email,
       CASE WHEN length(phone_digits) >= 7 THEN '***-***-' || right(phone_digits, 4)
            WHEN phone_number IS NOT NULL THEN '***' END AS masked_phone_number
FROM (
    SELECT *, regexp_replace(ssn, '[^0-9]', '', 'g') AS ssn_digits, trim(email, ' ') AS address,
           regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_digits
    FROM employee_master
)
