WITH changes AS (
    SELECT *, [supervisor, active, city, statecode, primary_job] AS state FROM {{employee_loads}}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY emp_id ORDER BY ingest_ts)
)
SELECT emp_id, (row_number() OVER history)::INT AS version_no, supervisor, active, city, statecode, primary_job,
       ingest_ts AS valid_from, lead(ingest_ts) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY emp_id ORDER BY ingest_ts)
