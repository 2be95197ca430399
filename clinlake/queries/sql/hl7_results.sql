SELECT * EXCLUDE (received_ts) FROM {{hl7_results}}
