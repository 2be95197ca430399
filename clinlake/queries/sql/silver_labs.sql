SELECT * EXCLUDE (batch_id, ingest_ts) FROM {{silver_results}}
