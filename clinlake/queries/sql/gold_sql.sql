SELECT statecode, test_name, count(DISTINCT test_id) AS tests, count(result_id) AS results,
       sum(is_abnormal)::BIGINT AS abnormal_results, avg(tat_days) AS avg_tat_days
FROM {{order_fact}}
WHERE order_dt BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
GROUP BY ALL
