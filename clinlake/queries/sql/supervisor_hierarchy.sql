WITH chains AS (
    SELECT emp_id, CASE WHEN count(above) = 0 THEN emp_id ELSE max(above) FILTER (is_head) END AS head_emp_id,
           count(above) AS steps, bool_or(above = emp_id) AS returns
    FROM {{silver_employees}} LEFT JOIN {{reporting_lines}} USING (emp_id)
    GROUP BY emp_id
)
SELECT emp_id, head_emp_id, CASE WHEN head_emp_id IS NOT NULL THEN steps::INT END AS depth,
       CASE WHEN head_emp_id IS NOT NULL THEN 'OK' WHEN returns THEN 'IN_CYCLE' ELSE 'BELOW_CYCLE' END AS chain_status
FROM chains
