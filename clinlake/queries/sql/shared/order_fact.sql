SELECT t.emp_id, t.test_id, t.test_name, provider_name, provider_location, order_date, status, amount, quantity,
       result_id, result_date, result_status, result_value, units, statecode, city, supervisor,
       order_date::DATE AS order_dt,
       result_date::DATE AS result_dt,
       (result_dt - order_dt)::DOUBLE AS tat_days,
       coalesce(lower(result_status) = 'abnormal', false)::INT AS is_abnormal,
       overdue::INT AS is_overdue,
       CASE WHEN is_abnormal = 1 THEN 'High' WHEN overdue THEN 'Medium' ELSE 'Low' END AS followup_priority
FROM {{flagged_tests}} t
LEFT JOIN {{silver_results}} r ON r.test_id = t.test_id
LEFT JOIN {{silver_employees}} e ON e.emp_id = t.emp_id
