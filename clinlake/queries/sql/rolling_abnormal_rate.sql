WITH daily AS (
    SELECT test_name, result_date::DATE AS result_day, count(*) AS results,
           count(*) FILTER (lower(result_status) = 'abnormal') AS abnormal_results
    FROM {{silver_results}}
    WHERE lower(result_status) IN ('normal', 'abnormal')
    GROUP BY ALL
)
SELECT d.*, sum(w.results)::BIGINT AS results_7d, sum(w.abnormal_results)::BIGINT AS abnormal_7d,
       sum(w.abnormal_results) / sum(w.results) AS abnormal_rate_7d
FROM daily d JOIN daily w ON w.test_name IS NOT DISTINCT FROM d.test_name AND d.result_day - w.result_day BETWEEN 0 AND 6
GROUP BY ALL
