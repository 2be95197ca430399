SELECT test_id, t.emp_id, order_date, e.ingest_ts AS known_since, statecode, supervisor, primary_job, active
FROM {{silver_tests}} t ASOF LEFT JOIN {{employee_loads}} e ON t.emp_id = e.emp_id AND t.order_date >= e.ingest_ts
