SELECT emp_id, emp_name, supervisor, active, city, statecode, primary_job, '***-' || right(ssn, 4) AS masked_ssn,
       sha256(concat_ws('::', emp_id, ssn, 'demo-salt')) AS ssn_hash, ingest_ts
FROM employee_master
WHERE emp_id IS NOT NULL AND created_date < DATE '2025-07-01'
QUALIFY row_number() OVER (
    PARTITION BY emp_id
    ORDER BY ingest_ts DESC, emp_name DESC, supervisor DESC, active DESC, city DESC, statecode DESC, primary_job DESC,
             masked_ssn DESC, ssn_hash DESC
) = 1
