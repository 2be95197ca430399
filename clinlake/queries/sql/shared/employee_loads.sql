SELECT * FROM employee_master
WHERE emp_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY emp_id, ingest_ts
    ORDER BY emp_name DESC, ssn DESC, email DESC, phone_number DESC, supervisor DESC, active DESC,
             city DESC, statecode DESC, zipcode DESC, primary_job DESC
) = 1
