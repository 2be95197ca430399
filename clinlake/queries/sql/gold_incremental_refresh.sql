WITH runs (age, today, loaded_before) AS (
    VALUES ('old', DATE '2025-06-23', TIMESTAMP '2025-06-24'), ('new', DATE '2025-06-30', TIMESTAMP 'infinity')
),
tests AS (
    SELECT * FROM test_master JOIN runs ON order_date::DATE <= today AND ingest_ts < loaded_before
    WHERE test_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY age, test_id
        ORDER BY ingest_ts DESC, test_name DESC, provider_name DESC, provider_location DESC, emp_id DESC,
                 order_date DESC, status DESC
    ) = 1
),
results AS (
    SELECT * FROM lab_results JOIN runs ON result_date::DATE <= today AND ingest_ts < loaded_before
    WHERE result_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY age, result_id
        ORDER BY ingest_ts DESC, test_id DESC, emp_id DESC, test_name DESC, loinc_code DESC, result_date DESC,
                 result_status DESC, result_value DESC
    ) = 1
),
facts AS (
    SELECT age, test_id, result_id, order_date::DATE AS order_dt, status, result_status, result_value,
           (result_date::DATE - order_dt)::DOUBLE AS tat_days,
           coalesce(status IN ('Ordered', 'In Progress') AND tests.today - order_dt > 7, false)::INT AS is_overdue
    FROM tests LEFT JOIN results USING (age, test_id)
),
unpaired AS (SELECT * EXCLUDE (age), min(age) AS age FROM facts GROUP BY ALL HAVING count(*) = 1)
SELECT test_id, result_id,
       CASE WHEN age = 'old' THEN 'DELETE' WHEN sides = 1 THEN 'INSERT' ELSE 'UPDATE' END AS change_type,
       order_dt, status, result_status, result_value, tat_days, is_overdue
FROM (SELECT *, count(*) OVER (PARTITION BY test_id, result_id) AS sides FROM unpaired)
WHERE age = 'new' OR sides = 1
