SELECT * FROM lab_results
WHERE result_id IS NOT NULL AND result_date < DATE '2025-07-01'
QUALIFY row_number() OVER (
    PARTITION BY result_id
    ORDER BY ingest_ts DESC, test_id DESC, emp_id DESC, test_name DESC, loinc_code DESC, result_date DESC,
             result_status DESC, result_value DESC, units DESC, comments DESC
) = 1
