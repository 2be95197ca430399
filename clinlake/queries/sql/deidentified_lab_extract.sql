WITH residents AS (
    SELECT emp_id, CASE WHEN regexp_matches(zipcode, '^[0-9]{5}') THEN left(zipcode, 3) END AS area
    FROM {{silver_employees}}
),
subjects AS (
    SELECT emp_id, CASE WHEN count(area) OVER (PARTITION BY area) >= 10 THEN area ELSE '000' END AS zip3 FROM residents
)
SELECT sha256(emp_id || '::demo-salt') AS subject_token, year(result_date)::INT AS result_year, zip3,
       loinc_code, result_status, result_value, units
FROM {{silver_results}} JOIN subjects USING (emp_id)
