SELECT test_id, emp_id, order_date, status, count(result_id) OVER (PARTITION BY test_id) AS result_count,
       result_id, result_date, result_status, tat_days, is_abnormal, is_overdue, followup_priority
FROM {{order_fact}}
QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY result_date DESC, result_id DESC) = 1
