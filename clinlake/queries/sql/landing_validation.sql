SELECT event_id, object_key,
       CASE verdict WHEN 'valid' THEN 200 WHEN 'unnamed' THEN 400 WHEN 'absent' THEN 404 WHEN 'error' THEN 500
                    ELSE 422 END AS status_code,
       verdict = 'valid' AS is_valid,
       CASE WHEN verdict IN ('valid', 'small') THEN size_bytes END AS file_size,
       CASE WHEN is_valid THEN last_modified END AS last_modified,
       CASE WHEN is_valid THEN coalesce(content_type, 'unknown') END AS content_type,
       CASE verdict WHEN 'unnamed' THEN 'the notice names no file'
                    WHEN 'extension' THEN 'the extension is not one of .csv, .parquet, .json, .hl7'
                    WHEN 'absent' THEN 'the file does not exist'
                    WHEN 'error' THEN 'the store answered ' || storage_error
                    WHEN 'small' THEN 'the file has fewer than 32 bytes' END AS reason
FROM {{notice_verdicts}}
