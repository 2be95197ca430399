SELECT t.*, list_filter([
    CASE WHEN (order_date < DATE '2025-07-01') IS NOT TRUE THEN 'TEMPORAL_VIOLATION' END,
    CASE WHEN test_id IS NULL THEN 'MISSING_test_id' END,
    CASE WHEN t.emp_id IS NULL THEN 'MISSING_emp_id' END,
    CASE WHEN order_date IS NULL THEN 'MISSING_order_date' END,
    CASE WHEN status IS NULL THEN 'MISSING_status' END,
    CASE WHEN status NOT IN ('Ordered', 'In Progress', 'Completed', 'Cancelled') THEN 'INVALID_DOMAIN_status' END,
    CASE WHEN e.emp_id IS NULL THEN 'ORPHAN_KEY_emp_id' END
], lambda code: code IS NOT NULL) AS failures
FROM test_master t LEFT JOIN (SELECT DISTINCT emp_id FROM employee_master) e ON e.emp_id = t.emp_id
