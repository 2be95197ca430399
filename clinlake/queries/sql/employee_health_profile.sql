WITH t AS {{flagged_tests}}, r AS {{silver_results}}, s AS {{silver_surveys}}, i AS {{silver_incidents}}
SELECT emp_id,
       (SELECT count(*) FROM t WHERE t.emp_id = e.emp_id) AS tests,
       (SELECT count(*) FROM t WHERE t.emp_id = e.emp_id AND overdue) AS overdue_tests,
       (SELECT count(*) FROM r WHERE r.emp_id = e.emp_id) AS results,
       (SELECT count(*) FROM r WHERE r.emp_id = e.emp_id AND lower(result_status) = 'abnormal') AS abnormal_results,
       (SELECT count(*) FROM s WHERE s.emp_id = e.emp_id) AS surveys,
       (SELECT count(*) FROM i WHERE i.emp_id = e.emp_id) AS incidents,
       (SELECT count(*) FROM i WHERE i.witness_emp_id = e.emp_id) AS witnessed_incidents,
       greatest(
           (SELECT max(order_date) FROM t WHERE t.emp_id = e.emp_id),
           (SELECT max(result_date) FROM r WHERE r.emp_id = e.emp_id),
           (SELECT max(order_date) FROM s WHERE s.emp_id = e.emp_id),
           (SELECT max(incident_date) FROM i WHERE i.emp_id = e.emp_id)
       ) AS last_activity
FROM {{silver_employees}} e
