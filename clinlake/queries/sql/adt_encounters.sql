WITH events AS (
    SELECT * FROM {{hl7_movements}}
    WHERE visit_id IS NOT NULL AND control_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY facility, control_id ORDER BY message_id) = 1
),
admissions AS (
    SELECT * FROM events
    WHERE event_code = 'A01' AND visit_id NOT IN (SELECT visit_id FROM events WHERE event_code = 'A11')
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY event_ts, message_id) = 1
)
SELECT visit_id, a.emp_id, a.facility, a.event_ts AS admitted_at,
       max(e.event_ts) FILTER (e.event_code = 'A03' AND e.event_ts >= a.event_ts) AS discharged_at,
       date_diff('second', admitted_at, discharged_at) / 3600 AS stay_hours,
       count(*) FILTER (e.event_code = 'A02') AS transfers,
       last(e.ward ORDER BY e.event_ts, e.message_id) FILTER (e.ward IS NOT NULL) AS last_ward
FROM admissions a JOIN events e USING (visit_id)
GROUP BY visit_id, a.emp_id, a.facility, a.event_ts
