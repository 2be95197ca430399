SELECT incident_id, i.emp_id, incident_date, count(test_id) AS followup_tests,
       first(test_id ORDER BY order_date, test_id) AS first_test_id, min(order_date) AS first_order_date
FROM {{silver_incidents}} i
LEFT JOIN {{silver_tests}} t
    ON t.emp_id = i.emp_id AND order_date BETWEEN incident_date AND incident_date + INTERVAL 168 HOUR
GROUP BY ALL
