SELECT claim_id, lag(claim_id) OVER service AS previous_claim_id, emp_id, provider_id, procedure_code,
       (service_start - lag(service_start) OVER service)::INT AS gap_days, billed_amount
FROM {{silver_claims}}
WHERE emp_id IS NOT NULL AND provider_id IS NOT NULL AND procedure_code IS NOT NULL
WINDOW service AS (PARTITION BY emp_id, provider_id, procedure_code ORDER BY service_start, claim_id)
QUALIFY gap_days <= 3
