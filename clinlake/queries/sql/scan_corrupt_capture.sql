SELECT entity, object_key, 'CORRUPT_RECORD' AS quarantine_reason, defect, sha256(line || '::demo-salt') AS line_hash
FROM {{csv_records}}
WHERE line_no > 1 AND defect IS NOT NULL
