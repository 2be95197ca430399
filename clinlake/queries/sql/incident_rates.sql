SELECT statecode, primary_job, count(DISTINCT e.emp_id) AS employees, count(incident_id) AS incidents,
       count(*) FILTER (lower(trim(severity_level, ' ')) IN ('high', 'critical')) AS severe_incidents,
       count(DISTINCT i.emp_id) AS affected_employees, 1000 * incidents / employees AS incidents_per_1000
FROM {{silver_employees}} e LEFT JOIN {{silver_incidents}} i ON i.emp_id = e.emp_id
GROUP BY statecode, primary_job
