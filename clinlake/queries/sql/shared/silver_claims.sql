SELECT * FROM claims
WHERE claim_id IS NOT NULL AND service_start < DATE '2025-07-01'
QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY ingest_ts DESC, emp_id DESC, provider_id DESC, claim_type DESC, diagnosis_code DESC,
             procedure_code DESC, service_start DESC, service_end DESC, quantity DESC, billed_amount DESC,
             paid_amount DESC, fraud_label DESC
) = 1
