SELECT * FROM {{landed_silver_tests}}
