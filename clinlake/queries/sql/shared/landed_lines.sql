SELECT object_key, last_modified, split_part(object_key, '/', 1) AS entity,
       lines[1] AS header_line, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (
    SELECT *, list_filter(
        regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'), lambda l: l <> ''
    ) AS lines
    FROM landing_files
)
WHERE entity IN ('employee_master', 'test_master', 'lab_results', 'survey_master', 'incident_master')
