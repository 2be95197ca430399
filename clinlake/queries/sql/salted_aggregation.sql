SELECT provider_id, count(billed_amount) AS billed_amount_count, sum(billed_amount) AS billed_amount_sum
FROM claims
GROUP BY ALL
