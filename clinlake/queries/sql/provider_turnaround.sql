SELECT provider_name, date_trunc('month', order_dt)::DATE AS order_month, count(*) AS tests, count(days) AS measured_tests,
       list(days ORDER BY days)[(count(days) + 1) // 2]::INT AS median_days,
       list(days ORDER BY days)[(9 * count(days) + 9) // 10]::INT AS p90_days,
       avg((days <= 7)::INT) AS within_7_days
FROM (SELECT *, CASE WHEN first_result_dt >= order_dt THEN first_result_dt - order_dt END AS days FROM {{order_outcomes}})
GROUP BY provider_name, order_month
