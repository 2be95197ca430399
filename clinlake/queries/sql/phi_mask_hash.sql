SELECT * EXCLUDE (ssn, email, phone_number),
       '***-' || right(ssn, 4) AS masked_ssn,
       sha256(concat_ws('::', emp_id, ssn, 'demo-salt')) AS ssn_hash,
       '***-' || right(email, 4) AS masked_email,
       sha256(concat_ws('::', emp_id, email, 'demo-salt')) AS email_hash,
       '***-' || right(phone_number, 4) AS masked_phone_number,
       sha256(concat_ws('::', emp_id, phone_number, 'demo-salt')) AS phone_number_hash
FROM employee_master
