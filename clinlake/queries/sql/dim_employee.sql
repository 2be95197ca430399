SELECT emp_id,
       array_to_string(list_transform(
           regexp_split_to_array(trim(emp_name, ' '), ' +'), lambda word: upper(word[1]) || lower(word[2:])
       ), ' ') AS emp_name,
       '***-**-' || right(nine_digits, 4) AS masked_ssn, sha256(nine_digits || '::demo-salt') AS ssn_hash, supervisor,
       CASE WHEN lower(trim(active, ' ')) = 'active' THEN 'Active' ELSE 'Inactive' END AS employment_status,
       trim(city, ' ') AS city,
       CASE WHEN regexp_full_match(statecode, ' *[A-Za-z]{2} *') THEN upper(trim(statecode, ' ')) END AS statecode,
       '***@' || domain AS masked_email,
       CASE WHEN domain = 'staff.example' THEN 'Corporate' WHEN domain IS NOT NULL THEN 'Webmail' END AS email_domain
FROM (
    SELECT *, nullif(regexp_extract(regexp_replace(ssn, '[^0-9]', '', 'g'), '^.{9}$'), '') AS nine_digits,
           nullif(lower(regexp_extract(trim(email, ' '), '^[^@]+@([^@]+)$', 1)), '') AS domain
    FROM {{silver_employees}}
)
