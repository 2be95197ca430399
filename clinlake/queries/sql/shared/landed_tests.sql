SELECT object_key, v['test_id'] AS test_id, v['test_name'] AS test_name, v['provider_name'] AS provider_name,
       v['provider_location'] AS provider_location, v['emp_id'] AS emp_id,
       try_cast(v['order_date'] AS TIMESTAMP) AS order_date, v['status'] AS status,
       try_cast(v['amount'] AS DOUBLE) AS amount, try_cast(v['quantity'] AS INT) AS quantity, last_modified
FROM {{csv_records}}
WHERE entity = 'test_master' AND line_no > 1 AND defect IS NULL
