SELECT 'test_master' AS entity, test_id AS record_id, status AS found_value, 'INVALID_DOMAIN_status' AS quarantine_reason
FROM test_master WHERE status NOT IN ('Ordered', 'In Progress', 'Completed', 'Cancelled')
UNION ALL
SELECT 'lab_results', result_id, result_status, 'INVALID_DOMAIN_result_status'
FROM lab_results WHERE result_status NOT IN ('Normal', 'Abnormal', 'Pending')
UNION ALL
SELECT 'employee_master', emp_id, active, 'INVALID_DOMAIN_active'
FROM employee_master WHERE active NOT IN ('Active', 'Inactive')
