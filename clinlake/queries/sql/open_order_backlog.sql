SELECT provider_name, report_date, count(*) AS open_tests, count(*) FILTER (report_date - order_dt > 7) AS overdue_tests
FROM (SELECT *, DATE '2025-01-01' + unnest(range(181))::INT AS report_date FROM {{order_outcomes}})
WHERE status IS DISTINCT FROM 'Cancelled' AND order_dt <= report_date AND (first_result_dt <= report_date) IS NOT TRUE
GROUP BY ALL
