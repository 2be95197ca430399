WITH judged AS (
    SELECT object_key, line, CASE
        WHEN len(fields) = 10
         AND fields[6] IS NOT DISTINCT FROM strftime(try_cast(fields[6] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
        THEN fields
    END AS f
    FROM {{csv_records}}
    WHERE entity = 'lab_results' AND line_no > 1
)
SELECT object_key, f[1] AS result_id, f[2] AS test_id, f[3] AS emp_id, f[4] AS test_name, f[5] AS loinc_code,
       f[6]::TIMESTAMP AS result_date, f[7] AS result_status, f[8] AS result_value, f[9] AS units, f[10] AS comments,
       CASE WHEN f IS NULL THEN line END AS corrupt_record
FROM judged
