SELECT result_id, test_id, order_date, result_date, tat_days, 'TAT_OUT_OF_RANGE' AS quarantine_reason
FROM {{order_fact}}
WHERE tat_days NOT BETWEEN 0 AND 30
