WITH records AS (SELECT * FROM {{csv_records}} WHERE line_no > 1 AND defect IS NULL),
employees AS (
    SELECT v['emp_id'] AS emp_id, v['statecode'] AS statecode
    FROM records
    WHERE entity = 'employee_master' AND v['created_date'] < '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY emp_id
        ORDER BY last_modified DESC, v['emp_name'] DESC, v['ssn'] DESC, v['email'] DESC, v['phone_number'] DESC,
                 v['supervisor'] DESC, v['active'] DESC, v['city'] DESC, statecode DESC
    ) = 1
),
results AS (
    SELECT v['test_id'] AS test_id, try_cast(v['result_date'] AS TIMESTAMP) AS result_date,
           v['result_status'] AS result_status
    FROM records
    WHERE entity = 'lab_results' AND v['result_id'] IS NOT NULL AND v['result_date'] < '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY v['result_id']
        ORDER BY last_modified DESC, test_id DESC, v['emp_id'] DESC, v['test_name'] DESC, v['loinc_code'] DESC,
                 result_date DESC, result_status DESC
    ) = 1
),
totals AS (
    SELECT order_date::DATE AS report_date, statecode, count(DISTINCT test_id) AS tests,
           count(*) FILTER (status = 'Completed') AS completed,
           count(*) FILTER (lower(result_status) = 'abnormal') AS abnormal,
           sum(result_date::DATE - order_date::DATE) AS days, count(result_date) AS n
    FROM {{landed_silver_tests}} LEFT JOIN results USING (test_id) LEFT JOIN employees USING (emp_id)
    GROUP BY ALL
)
SELECT report_date, statecode, tests AS total_tests, completed AS completed_tests,
       sign(days) * ((200 * abs(days) + n) // (2 * n)) / 100 AS avg_tat_days, abnormal AS abnormal_results,
       ((20000 * completed + tests) // (2 * tests)) / 10000 AS completion_rate, DATE '2025-06-30' AS processed_date
FROM totals
