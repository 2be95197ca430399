SELECT * FROM employee_master
WHERE emp_id IS NOT NULL AND created_date < DATE '2025-07-01'
QUALIFY row_number() OVER (
    PARTITION BY emp_id
    ORDER BY ingest_ts DESC, emp_name DESC, ssn DESC, email DESC, phone_number DESC, supervisor DESC, active DESC,
             city DESC, statecode DESC, zipcode DESC, primary_job DESC, created_date DESC
) = 1
