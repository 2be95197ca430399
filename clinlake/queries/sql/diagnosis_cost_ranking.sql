WITH totals AS (
    SELECT network_name, d.diagnosis_code, description, count(*) AS claim_count,
           coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS paid_total
    FROM {{silver_claims}} c
    JOIN {{diagnoses}} d ON plain_code = upper(regexp_replace(c.diagnosis_code, '[ .]', '', 'g'))
    LEFT JOIN providers USING (provider_id)
    GROUP BY ALL
)
SELECT network_name,
       row_number() OVER (PARTITION BY network_name ORDER BY paid_total DESC, diagnosis_code)::INT AS cost_rank,
       diagnosis_code, description, claim_count, paid_total
FROM totals
QUALIFY cost_rank <= 10
