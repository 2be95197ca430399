WITH cells AS (
    SELECT entity, column_name, cell, CASE WHEN is_text THEN cell END AS text, is_text
    FROM (
        SELECT 'employee_master' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM employee_master)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'test_master' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM test_master)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'lab_results' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM lab_results)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'survey_master' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM survey_master)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'incident_master' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM incident_master)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    )
    JOIN (SELECT table_name AS entity, column_name, data_type = 'VARCHAR' AS is_text FROM information_schema.columns)
        USING (entity, column_name)
    WHERE column_name NOT IN ('batch_id', 'ingest_ts')
)
SELECT entity, column_name, count(*) AS total_rows, count(*) FILTER (cell IS NULL) AS null_values,
       CASE WHEN is_text THEN count(*) FILTER (trim(text, ' ') = '') END AS blank_values,
       CASE WHEN is_text THEN count(*) FILTER (trim(text, ' ') <> text) END AS padded_values,
       max(length(text))::INT AS max_length
FROM cells
GROUP BY entity, column_name, is_text
