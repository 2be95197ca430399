SELECT * EXCLUDE (object_key, last_modified), object_key
FROM {{landed_tests}}
WHERE test_id IS NOT NULL AND order_date < DATE '2025-07-01'
QUALIFY row_number() OVER (
    PARTITION BY test_id
    ORDER BY last_modified DESC, test_name DESC, provider_name DESC, provider_location DESC, emp_id DESC,
             order_date DESC, status DESC, amount DESC, quantity DESC, object_key DESC
) = 1
