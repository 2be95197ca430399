WITH stays AS (
    SELECT * FROM {{silver_claims}}
    WHERE claim_type = 'Inpatient' AND emp_id IS NOT NULL AND service_end >= service_start
    QUALIFY row_number() OVER (PARTITION BY emp_id, service_start, service_end ORDER BY claim_id) = 1
),
flagged AS (
    SELECT provider_id, service_start - lag(service_end) OVER history BETWEEN 0 AND 30 AS came_back,
           lead(service_start) OVER history - service_end BETWEEN 0 AND 30 AS will_return
    FROM stays
    WINDOW history AS (PARTITION BY emp_id ORDER BY service_start, service_end)
)
SELECT provider_id, count(*) AS stays, count(*) FILTER (came_back) AS readmissions,
       count(*) FILTER (will_return) AS returned_stays, readmissions / count(*) AS readmission_rate
FROM flagged
GROUP BY provider_id
