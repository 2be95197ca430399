SELECT 'Observation' AS resourceType, result_id AS id,
       CASE WHEN lower(result_status) IN ('normal', 'abnormal') THEN 'final' ELSE 'preliminary' END AS status,
       'http://loinc.org' AS code_coding_system, coalesce(loinc_code, 'UNK') AS code_coding_code,
       test_name AS code_coding_display, test_name AS code_text, 'Patient/' || emp_id AS subject_reference,
       result_date AS effectiveDateTime, number AS valueQuantity_value, coalesce(units, 'unit') AS valueQuantity_unit,
       'http://unitsofmeasure.org' AS valueQuantity_system, result_status AS interpretation
FROM {{numeric_results}}
