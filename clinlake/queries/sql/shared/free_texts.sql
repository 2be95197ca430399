SELECT 'lab_results' AS entity, result_id AS record_id, comments AS text FROM lab_results
UNION ALL SELECT 'incident_master', incident_id, description FROM incident_master
UNION ALL SELECT 'survey_master', survey_id, answers_raw FROM survey_master
