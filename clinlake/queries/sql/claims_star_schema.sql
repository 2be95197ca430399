SELECT claim_id, coalesce('emp:' || e.emp_id, 'unknown') AS patient_key, e.emp_id AS patient_id,
       e.statecode AS patient_state, provider_id, provider_name, network_name, claim_type,
       date_trunc('month', service_start)::DATE AS service_month,
       CASE WHEN claim_type = 'Inpatient' AND service_end >= service_start
            THEN (service_end - service_start)::INT END AS stay_days,
       billed_amount, paid_amount
FROM {{silver_claims}} c
LEFT JOIN {{silver_employees}} e ON e.emp_id = c.emp_id
LEFT JOIN providers USING (provider_id)
