SELECT e.event_id, e.object_key, f.size_bytes, f.last_modified, f.content_type, f.storage_error,
       lower(regexp_extract(ltrim(string_split(e.object_key, '/')[-1], '.'), '\.[^.]*$')) AS extension,
       CASE WHEN coalesce(e.object_key, '') = '' THEN 'unnamed'
            WHEN extension NOT IN ('.csv', '.parquet', '.json', '.hl7') THEN 'extension'
            WHEN f.object_key IS NULL OR storage_error = '404' THEN 'absent'
            WHEN storage_error IS NOT NULL THEN 'error'
            WHEN size_bytes < 32 THEN 'small'
            ELSE 'valid' END AS verdict
FROM (SELECT DISTINCT * FROM landing_events) e
LEFT JOIN landing_files f ON f.object_key = e.object_key AND coalesce(e.bucket_name, '') IN ('', 'landing')
