SELECT * FROM survey_master
WHERE survey_id IS NOT NULL AND order_date < DATE '2025-07-01'
QUALIFY row_number() OVER (
    PARTITION BY survey_id
    ORDER BY ingest_ts DESC, survey_name DESC, provider_name DESC, provider_location DESC, emp_id DESC,
             order_date DESC, completion_date DESC, status DESC, answers_raw DESC
) = 1
