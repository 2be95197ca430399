SELECT * EXCLUDE (last_modified) FROM {{landed_tests}}
