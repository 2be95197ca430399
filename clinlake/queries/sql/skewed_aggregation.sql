SELECT provider_name, count(amount) AS amount_count, sum(amount) AS amount_sum FROM test_master GROUP BY provider_name
