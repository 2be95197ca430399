SELECT DISTINCT result_id, test_id, emp_id, loinc_code, result_value, 'High' AS followup_priority
FROM {{hl7_results}}
WHERE result_status = 'Abnormal' AND result_id IS NOT NULL
