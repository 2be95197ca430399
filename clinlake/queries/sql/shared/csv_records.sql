WITH split AS (
    SELECT *, list_transform([header_line, line], lambda l: list_transform(
        regexp_extract_all(l || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    )) AS parts
    FROM {{landed_lines}}
    WHERE lower(object_key) LIKE '%.csv'
),
named AS (
    SELECT * EXCLUDE (parts),
           list_transform(parts[1], lambda n: lower(trim(n, ' '))) AS names,
           list_transform(parts[2], lambda f: nullif(f, '')) AS fields
    FROM split
),
bound AS (
    SELECT *, map(list_distinct(names), list_transform(list_distinct(names), lambda n: fields[list_position(names, n)])) AS v,
           CASE entity WHEN 'employee_master' THEN [v['created_date']]
                       WHEN 'test_master' THEN [v['order_date']]
                       WHEN 'lab_results' THEN [v['result_date']]
                       WHEN 'survey_master' THEN [v['order_date'], v['completion_date']]
                       ELSE [v['incident_date']] END AS times
    FROM named
)
SELECT *, CASE
    WHEN len(fields) <> len(names) THEN 'FIELD_COUNT'
    WHEN len(list_filter(times, lambda t: t IS DISTINCT FROM strftime(try_cast(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'))) > 0
        THEN 'BAD_VALUE'
    WHEN entity = 'test_master' AND (
        NOT regexp_full_match(v['amount'], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        OR NOT regexp_full_match(v['quantity'], '[+-]?[0-9]+')
        OR (v['quantity'] IS NOT NULL AND try_cast(v['quantity'] AS INT) IS NULL)
    ) THEN 'BAD_VALUE'
END AS defect
FROM bound
