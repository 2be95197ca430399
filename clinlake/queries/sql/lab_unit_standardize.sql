SELECT result_id, loinc_code, result_value, units, standard_value, standard_unit FROM {{standard_results}}
