WITH sizes AS (
    SELECT 'employee_master' AS table_name,
           (SELECT count(*) FROM employee_master) AS input, (SELECT count(*) FROM {{silver_employees}}) AS kept
    UNION ALL SELECT 'test_master', (SELECT count(*) FROM test_master), (SELECT count(*) FROM {{silver_tests}})
    UNION ALL SELECT 'lab_results', (SELECT count(*) FROM lab_results), (SELECT count(*) FROM {{silver_results}})
),
fact AS {{order_fact}}
SELECT 'silver' AS layer, table_name, kept AS row_count FROM sizes
UNION ALL SELECT 'quarantine', table_name, input - kept FROM sizes
UNION ALL SELECT 'gold', 'fact_test_order', count(*) FROM fact
UNION ALL SELECT 'gold', 'health_summary_output', count(*) FROM (SELECT DISTINCT order_dt, statecode FROM fact)
UNION ALL SELECT 'gold', 'fhir_observations', kept FROM sizes WHERE table_name = 'lab_results'
