WITH declared AS (
    SELECT table_name AS entity, list(column_name ORDER BY ordinal_position) AS wanted
    FROM information_schema.columns
    WHERE column_name NOT IN ('batch_id', 'ingest_ts')
    GROUP BY ALL
),
headers AS (
    SELECT object_key, entity, list_filter(names, lambda n, i: list_position(names, n) = i) AS found,
           count(*) - 1 AS record_count
    FROM {{csv_records}}
    GROUP BY ALL
),
compared AS (
    SELECT *, list_filter(wanted, lambda n: NOT list_contains(found, n)) AS missing FROM headers JOIN declared USING (entity)
)
SELECT object_key, entity,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(list_filter(found, lambda n: NOT list_contains(wanted, n)), ','), '') AS extra_columns,
       list_filter(found, lambda n: list_contains(wanted, n))
           <> list_filter(wanted, lambda n: list_contains(found, n)) AS is_reordered,
       NOT list_has_any(missing, [wanted[1], 'emp_id', 'test_id']) AS is_accepted,
       record_count
FROM compared
