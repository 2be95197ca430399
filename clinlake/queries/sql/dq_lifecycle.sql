SELECT test_id, emp_id, status, r.test_id IS NOT NULL AS has_result,
       CASE WHEN (lower(status) = 'completed' AND NOT has_result) OR (lower(status) = 'cancelled' AND has_result)
            THEN 'LIFECYCLE_ERROR' END AS quarantine_reason
FROM {{silver_tests}}
LEFT JOIN (SELECT DISTINCT test_id FROM lab_results WHERE result_date IS NOT NULL) r USING (test_id)
