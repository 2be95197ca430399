SELECT test_id, emp_id, provider_name, order_date, order_dt, status, statecode, city, supervisor, is_overdue,
       max(is_abnormal) AS is_abnormal, min(result_dt) AS first_result_dt
FROM {{order_fact}}
GROUP BY ALL
