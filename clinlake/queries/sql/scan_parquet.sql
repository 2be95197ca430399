SELECT * EXCLUDE (batch_id, ingest_ts) FROM test_master
