SELECT emp_id, identifier_type, sha256(identifier || '::demo-salt') AS token,
       count(*) OVER (PARTITION BY identifier_type, identifier) AS holder_count
FROM {{identifiers}}
