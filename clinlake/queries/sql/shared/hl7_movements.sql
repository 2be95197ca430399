WITH firsts AS (
    SELECT * FROM {{hl7_segments}} QUALIFY row_number() OVER (PARTITION BY message_id, kind ORDER BY segment_no) = 1
)
SELECT msh.message_id, msh.f[10][1] AS control_id, msh.f[4][1] AS facility, msh.f[9][2] AS event_code,
       msh.times[7] AS event_ts, pid.f[3][1] AS emp_id, pv1.f[2][1] AS patient_class, pv1.f[3][1] AS ward,
       pv1.f[19][1] AS visit_id, pv1.times[44] AS admit_ts, pv1.times[45] AS discharge_ts
FROM firsts msh
LEFT JOIN firsts pid ON pid.message_id = msh.message_id AND pid.kind = 'PID|'
LEFT JOIN firsts pv1 ON pv1.message_id = msh.message_id AND pv1.kind = 'PV1|'
WHERE msh.kind = 'MSH|' AND msh.f[9][1] = 'ADT'
