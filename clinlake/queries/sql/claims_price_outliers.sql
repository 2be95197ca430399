WITH priced AS (SELECT * FROM {{silver_claims}} WHERE quantity > 0 AND billed_amount > 0),
peers AS (
    SELECT procedure_code, quantity, list(billed_amount ORDER BY billed_amount)[(count(*) + 1) // 2] AS median_amount,
           count(*) AS peer_count
    FROM priced
    GROUP BY procedure_code, quantity
)
SELECT claim_id, provider_id, procedure_code, quantity, billed_amount, median_amount, peer_count,
       billed_amount::DOUBLE / median_amount::DOUBLE AS price_ratio
FROM priced JOIN peers USING (procedure_code, quantity)
WHERE billed_amount > 3 * median_amount
