WITH employees AS (
    SELECT emp_id AS id, CASE
        WHEN (created_date < DATE '2025-07-01') IS NOT TRUE THEN 'TEMPORAL_VIOLATION'
        WHEN emp_id IS NULL THEN 'MISSING_emp_id'
        WHEN active IS NULL THEN 'MISSING_active'
    END AS reason
    FROM employee_master
),
staff AS (SELECT id FROM employees WHERE reason IS NULL),
results AS (
    SELECT *, result_id AS id, CASE
        WHEN (result_date < DATE '2025-07-01') IS NOT TRUE THEN 'TEMPORAL_VIOLATION'
        WHEN result_id IS NULL THEN 'MISSING_result_id'
        WHEN test_id IS NULL THEN 'MISSING_test_id'
        WHEN emp_id IS NULL THEN 'MISSING_emp_id'
        WHEN result_status IS NULL THEN 'MISSING_result_status'
    END AS reason
    FROM lab_results
),
answered AS (
    SELECT test_id FROM results WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC, test_id DESC) = 1
),
judged AS (
    SELECT 'employee_master' AS entity, id, reason FROM employees
    UNION ALL SELECT 'lab_results', id, reason FROM results
    UNION ALL
    SELECT 'test_master', test_id, CASE
        WHEN (order_date < DATE '2025-07-01') IS NOT TRUE THEN 'TEMPORAL_VIOLATION'
        WHEN test_id IS NULL THEN 'MISSING_test_id'
        WHEN emp_id IS NULL THEN 'MISSING_emp_id'
        WHEN status IS NULL THEN 'MISSING_status'
        WHEN status NOT IN ('Ordered', 'In Progress', 'Completed', 'Cancelled') THEN 'INVALID_DOMAIN_status'
        WHEN emp_id NOT IN (SELECT id FROM staff) THEN 'ORPHAN_KEY_emp_id'
        WHEN status = 'Completed' AND test_id NOT IN (SELECT test_id FROM answered) THEN 'LIFECYCLE_ERROR'
        WHEN status = 'Cancelled' AND test_id IN (SELECT test_id FROM answered) THEN 'LIFECYCLE_ERROR'
    END
    FROM test_master
    UNION ALL
    SELECT 'survey_master', survey_id, CASE
        WHEN (order_date < DATE '2025-07-01') IS NOT TRUE THEN 'TEMPORAL_VIOLATION'
        WHEN survey_id IS NULL THEN 'MISSING_survey_id'
        WHEN emp_id IS NULL THEN 'MISSING_emp_id'
        WHEN emp_id NOT IN (SELECT id FROM staff) THEN 'ORPHAN_KEY_emp_id'
    END
    FROM survey_master
    UNION ALL
    SELECT 'incident_master', incident_id, CASE
        WHEN (incident_date < DATE '2025-07-01') IS NOT TRUE THEN 'TEMPORAL_VIOLATION'
        WHEN incident_id IS NULL THEN 'MISSING_incident_id'
        WHEN emp_id IS NULL THEN 'MISSING_emp_id'
    END
    FROM incident_master
)
SELECT entity, coalesce(reason, CASE WHEN copy_no = 1 THEN 'VALID' ELSE 'DUPLICATE_KEY' END) AS outcome,
       count(*) AS row_count
FROM (SELECT *, row_number() OVER (PARTITION BY entity, id, reason) AS copy_no FROM judged)
GROUP BY ALL
