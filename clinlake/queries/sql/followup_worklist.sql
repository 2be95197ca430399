SELECT supervisor,
       row_number() OVER (PARTITION BY supervisor ORDER BY is_abnormal DESC, order_date, test_id)::INT AS list_position,
       test_id, emp_id, order_date, CASE WHEN is_abnormal = 1 THEN 'High' ELSE 'Medium' END AS followup_priority,
       count(*) OVER (PARTITION BY supervisor) AS list_size
FROM {{order_outcomes}}
WHERE is_abnormal = 1 OR is_overdue = 1
QUALIFY list_position <= 20
