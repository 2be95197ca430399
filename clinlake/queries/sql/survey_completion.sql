SELECT survey_name, date_trunc('month', order_date)::DATE AS order_month, statecode, count(*) AS surveys,
       count(*) FILTER (status = 'Completed') AS completed_surveys, completed_surveys / surveys AS completion_rate,
       avg(completion_date::DATE - order_date::DATE) FILTER (
           status = 'Completed' AND completion_date >= order_date AND completion_date < DATE '2025-07-01'
       ) AS avg_days_to_complete
FROM {{silver_surveys}} JOIN {{silver_employees}} USING (emp_id)
GROUP BY survey_name, order_month, statecode
