WITH judged AS (
    SELECT test_id, emp_id, order_date, ingest_ts,
           CASE WHEN (order_date::DATE <= ingest_ts::DATE) IS NOT TRUE THEN 'TEMPORAL_VIOLATION'
                WHEN NOT EXISTS (SELECT 1 FROM employee_master e WHERE e.emp_id = t.emp_id AND e.ingest_ts <= t.ingest_ts)
                THEN 'ORPHAN_KEY_emp_id' END AS first_reason,
           CASE WHEN (order_date < DATE '2025-07-01') IS NOT TRUE THEN 'TEMPORAL_VIOLATION'
                WHEN NOT EXISTS (SELECT 1 FROM employee_master e WHERE e.emp_id = t.emp_id)
                THEN 'ORPHAN_KEY_emp_id' END AS replay_reason
    FROM test_master t
)
SELECT *, replay_reason IS NULL AS released FROM judged WHERE first_reason IS NOT NULL
