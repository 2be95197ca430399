SELECT result_date::DATE AS result_day, test_name, count(DISTINCT result_id) AS results,
       count(DISTINCT result_id) FILTER (lower(result_status) = 'abnormal') AS abnormal_results
FROM lab_results
WHERE result_id IS NOT NULL AND result_date < DATE '2025-07-01'
GROUP BY ALL
