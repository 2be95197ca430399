SELECT DISTINCT emp_id, identifier_type, identifier
FROM (
    SELECT emp_id, 'ssn' AS identifier_type, regexp_replace(ssn, '[^0-9]', '', 'g') AS identifier
    FROM employee_master WHERE length(identifier) = 9
    UNION ALL
    SELECT emp_id, 'phone_number', right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 10) AS identifier
    FROM employee_master WHERE length(identifier) = 10
    UNION ALL
    SELECT emp_id, 'email', lower(trim(email, ' ')) AS identifier
    FROM employee_master WHERE regexp_full_match(identifier, '[^@]+@[^@]+')
)
WHERE emp_id IS NOT NULL
