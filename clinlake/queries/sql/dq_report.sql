WITH judged AS (
    SELECT 'test_master' AS entity, ingest_ts::DATE AS ingestion_date, failures FROM {{order_failures}}
    UNION ALL
    SELECT 'employee_master', ingest_ts::DATE, list_where(
        ['TEMPORAL_VIOLATION', 'MISSING_emp_id', 'MISSING_active', 'MISSING_created_date'],
        [(created_date < DATE '2025-07-01') IS NOT TRUE, emp_id IS NULL, active IS NULL, created_date IS NULL]
    )
    FROM employee_master
    UNION ALL
    SELECT 'lab_results', ingest_ts::DATE, list_where(
        ['TEMPORAL_VIOLATION', 'MISSING_result_id', 'MISSING_test_id', 'MISSING_emp_id', 'MISSING_result_date',
         'MISSING_result_status'],
        [(result_date < DATE '2025-07-01') IS NOT TRUE, result_id IS NULL, test_id IS NULL, emp_id IS NULL,
         result_date IS NULL, result_status IS NULL]
    )
    FROM lab_results
),
counted AS (SELECT *, count(*) OVER (PARTITION BY entity, ingestion_date) AS total_rows FROM judged)
SELECT entity, ingestion_date, reason, count(*) AS rejected_rows, total_rows,
       count(*) / total_rows AS reject_rate, 20 * count(*) > total_rows AS is_breached
FROM (SELECT *, unnest(failures) AS reason FROM counted)
GROUP BY entity, ingestion_date, reason, total_rows
