SELECT object_key, size_bytes, last_modified
FROM landing_files f
WHERE storage_error IS NULL AND size_bytes >= 32
  AND lower(regexp_extract(ltrim(string_split(object_key, '/')[-1], '.'), '\.[^.]*$'))
      IN ('.csv', '.parquet', '.json', '.hl7')
  AND NOT EXISTS (
      SELECT 1 FROM landing_events e WHERE e.object_key = f.object_key AND coalesce(bucket_name, '') IN ('', 'landing')
  )
