SELECT * FROM (
    SELECT 'test_master' AS entity, test_id AS record_id, emp_id AS foreign_value, 'ORPHAN_KEY_emp_id' AS quarantine_reason
    FROM test_master
    UNION ALL SELECT 'lab_results', result_id, emp_id, 'ORPHAN_KEY_emp_id' FROM lab_results
    UNION ALL SELECT 'survey_master', survey_id, emp_id, 'ORPHAN_KEY_emp_id' FROM survey_master
    UNION ALL SELECT 'incident_master', incident_id, emp_id, 'ORPHAN_KEY_emp_id' FROM incident_master
    UNION ALL
    SELECT 'incident_master', incident_id, witness_emp_id, 'ORPHAN_KEY_witness_emp_id'
    FROM incident_master WHERE witness_emp_id IS NOT NULL
) ANTI JOIN employee_master ON emp_id = foreign_value
UNION ALL
SELECT 'lab_results', result_id, test_id, 'ORPHAN_KEY_test_id' FROM lab_results ANTI JOIN test_master USING (test_id)
