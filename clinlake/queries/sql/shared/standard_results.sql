WITH conversions (spelling, standard_unit, factor) AS (
    VALUES ('mg/dl', 'mg/dL', 1), ('g/dl', 'g/dL', 1), ('mmol/l', 'mmol/L', 1), ('ug/l', 'ug/L', 1), ('u/l', 'U/L', 1),
           ('10*9/l', '10*9/L', 1), ('%', '%', 1), ('mg/l', 'mg/dL', 0.1), ('g/l', 'g/dL', 0.1),
           ('umol/l', 'mmol/L', 0.001), ('ng/ml', 'ug/L', 1), ('iu/l', 'U/L', 1)
)
SELECT *, number * factor::DOUBLE AS standard_value
FROM {{numeric_results}} LEFT JOIN conversions ON spelling = lower(replace(trim(units, ' '), chr(181), 'u'))
