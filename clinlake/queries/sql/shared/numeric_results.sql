SELECT *, CASE
    WHEN regexp_full_match(result_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
         AND isfinite(try_cast(result_value AS DOUBLE))
    THEN try_cast(result_value AS DOUBLE)
END AS number
FROM {{silver_results}}
