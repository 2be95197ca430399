SELECT provider_id, date_trunc('month', service_start)::DATE AS service_month, network_name, count(*) AS claim_count,
       count(DISTINCT e.emp_id) AS patients, count(*) FILTER (e.emp_id IS NULL) AS unknown_patient_claims,
       coalesce(sum(billed_amount), 0)::DECIMAL(22, 2) AS billed_total,
       coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS paid_total
FROM {{silver_claims}} c
LEFT JOIN {{silver_employees}} e ON e.emp_id = c.emp_id
LEFT JOIN providers USING (provider_id)
GROUP BY ALL
