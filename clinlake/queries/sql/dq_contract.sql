SELECT test_id, emp_id, order_date, status, len(failures)::INT AS failure_count, failures[1] AS quarantine_reason,
       nullif(array_to_string(failures, ','), '') AS quarantine_reasons
FROM {{order_failures}}
