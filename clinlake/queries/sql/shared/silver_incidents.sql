SELECT * FROM incident_master
WHERE incident_id IS NOT NULL AND incident_date < DATE '2025-07-01'
QUALIFY row_number() OVER (
    PARTITION BY incident_id
    ORDER BY ingest_ts DESC, incident_date DESC, incident_type DESC, location DESC, emp_id DESC,
             witness_emp_id DESC, description DESC, severity_level DESC
) = 1
