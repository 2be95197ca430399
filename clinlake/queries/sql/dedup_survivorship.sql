SELECT survey_id, emp_id, status, completion_date, ingest_ts,
       CASE WHEN survey_id IS NOT NULL THEN count(*) OVER (PARTITION BY survey_id) END AS copies,
       CASE WHEN survey_id IS NULL THEN 'MISSING_survey_id'
            WHEN row_number() OVER newest > 1 THEN 'DUPLICATE_KEY' END AS quarantine_reason
FROM survey_master
WINDOW newest AS (
    PARTITION BY survey_id
    ORDER BY ingest_ts DESC, survey_name DESC, provider_name DESC, provider_location DESC, emp_id DESC,
             order_date DESC, completion_date DESC, status DESC, answers_raw DESC
)
