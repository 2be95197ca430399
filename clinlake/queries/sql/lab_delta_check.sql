SELECT result_id, emp_id, loinc_code, result_date, standard_value, standard_unit,
       lag(result_id) OVER series AS previous_result_id, lag(standard_value) OVER series AS previous_value,
       emp_id = 'E00000000' AS is_shared_account
FROM {{standard_results}}
WHERE emp_id IS NOT NULL AND loinc_code IS NOT NULL AND standard_value > 0
WINDOW series AS (PARTITION BY emp_id, loinc_code ORDER BY result_date, result_id)
QUALIFY standard_unit = lag(standard_unit) OVER series
    AND result_date::DATE - lag(result_date::DATE) OVER series <= 30
    AND (standard_value > 5 * previous_value OR previous_value > 5 * standard_value)
