SELECT result_id, test_id, r.emp_id, result_date, e.emp_id IS NOT NULL AS is_matched, statecode, city, supervisor
FROM lab_results r LEFT JOIN {{silver_employees}} e ON e.emp_id = r.emp_id
