WITH gaps AS (
    SELECT 'employee_master' AS entity, emp_id AS record_id, ingest_ts,
           list_where(['emp_id', 'active', 'created_date'], [emp_id IS NULL, active IS NULL, created_date IS NULL]) AS missing
    FROM employee_master
    UNION ALL
    SELECT 'test_master', test_id, ingest_ts, list_where(
        ['test_id', 'emp_id', 'order_date', 'status'], [test_id IS NULL, emp_id IS NULL, order_date IS NULL, status IS NULL]
    )
    FROM test_master
    UNION ALL
    SELECT 'lab_results', result_id, ingest_ts, list_where(
        ['result_id', 'test_id', 'emp_id', 'result_date', 'result_status'],
        [result_id IS NULL, test_id IS NULL, emp_id IS NULL, result_date IS NULL, result_status IS NULL]
    )
    FROM lab_results
    UNION ALL
    SELECT 'survey_master', survey_id, ingest_ts,
           list_where(['survey_id', 'emp_id', 'order_date'], [survey_id IS NULL, emp_id IS NULL, order_date IS NULL])
    FROM survey_master
    UNION ALL
    SELECT 'incident_master', incident_id, ingest_ts,
           list_where(['incident_id', 'emp_id', 'incident_date'], [incident_id IS NULL, emp_id IS NULL, incident_date IS NULL])
    FROM incident_master
)
SELECT entity, record_id, ingest_ts, array_to_string(missing, ',') AS missing_columns,
       'MISSING_' || missing[1] AS quarantine_reason
FROM gaps
WHERE len(missing) > 0
