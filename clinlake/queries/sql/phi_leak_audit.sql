WITH texts AS {{free_texts}},
mentions AS (
    SELECT entity, record_id, 'email' AS identifier_type,
           lower(unnest(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'))) AS identifier
    FROM texts
    UNION ALL
    SELECT entity, record_id, 'ssn', unnest(list_transform(groups, lambda g, i: CASE
        WHEN [length(g), length(groups[i + 1]), length(groups[i + 2])] = [3, 2, 4] THEN g || groups[i + 1] || groups[i + 2]
    END))
    FROM (SELECT *, string_split(unnest(regexp_extract_all(text, '[0-9-]+')), '-') AS groups FROM texts)
)
SELECT DISTINCT entity, record_id, identifier_type, emp_id AS owner_emp_id
FROM mentions JOIN {{identifiers}} USING (identifier_type, identifier)
WHERE identifier <> '000000000'
