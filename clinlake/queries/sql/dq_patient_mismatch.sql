SELECT test_id, result_id, r.emp_id AS result_emp_id, t.emp_id AS order_emp_id, 'PATIENT_MISMATCH' AS quarantine_reason
FROM {{silver_results}} r JOIN {{silver_tests}} t USING (test_id)
WHERE r.emp_id <> t.emp_id
