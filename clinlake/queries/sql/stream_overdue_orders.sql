SELECT test_id, emp_id, provider_name, order_date, status, days_open
FROM (SELECT *, ((SELECT max(ingest_ts)::DATE FROM test_master) - order_date::DATE)::INT AS days_open FROM {{silver_tests}})
WHERE status IN ('Ordered', 'In Progress') AND days_open > 7
