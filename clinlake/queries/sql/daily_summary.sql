WITH totals AS (
    SELECT order_dt AS report_date, statecode, count(DISTINCT test_id) AS tests,
           count(*) FILTER (status = 'Completed') AS completed, sum(is_abnormal)::BIGINT AS abnormal,
           sum(tat_days::BIGINT) AS days, count(tat_days) AS n
    FROM {{order_fact}}
    GROUP BY ALL
)
SELECT report_date, statecode, tests AS total_tests, completed AS completed_tests,
       sign(days) * ((200 * abs(days) + n) // (2 * n)) / 100 AS avg_tat_days, abnormal AS abnormal_results,
       ((20000 * completed + tests) // (2 * tests)) / 10000 AS completion_rate, DATE '2025-06-30' AS processed_date
FROM totals
