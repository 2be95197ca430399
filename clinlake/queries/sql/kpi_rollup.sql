SELECT (grouping(order_month) + grouping(statecode) + grouping(city))::INT AS rollup_level, order_month, statecode, city,
       count(*) AS tests, count(DISTINCT emp_id) AS employees,
       count(*) FILTER (status = 'Completed') AS completed_tests, sum(is_abnormal)::BIGINT AS abnormal_tests,
       completed_tests / tests AS completion_rate
FROM (SELECT *, date_trunc('month', order_dt)::DATE AS order_month FROM {{order_outcomes}})
GROUP BY ROLLUP (order_month, statecode, city)
HAVING count(*) > 0
