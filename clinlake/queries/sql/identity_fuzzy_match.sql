WITH plain AS (
    SELECT emp_id, lower(regexp_replace(trim(emp_name, ' '), ' +', ' ', 'g')) AS name,
           lower(regexp_replace(trim(city, ' '), ' +', ' ', 'g')) AS place
    FROM {{silver_employees}}
    WHERE name <> '' AND place <> ''
)
SELECT a.emp_id AS emp_id_a, b.emp_id AS emp_id_b, (a.name <> b.name)::INT AS name_distance
FROM plain a JOIN plain b ON a.place = b.place AND a.emp_id < b.emp_id
-- This levenshtein counts bytes, of which one edit changes at most four. The list tries each position.
WHERE CASE WHEN levenshtein(a.name, b.name) <= 4 THEN len(list_filter(
    range(length(a.name) + 1),
    lambda i: a.name[:i] = b.name[:i]
        AND (a.name[i + 2:] IN (b.name[i + 2:], b.name[i + 1:]) OR a.name[i + 1:] = b.name[i + 2:])
)) > 0 END
