SELECT event_id, n.object_key, CASE WHEN verdict = 'valid' THEN 'SUCCESS' ELSE 'REJECTED' END AS outcome,
       CASE WHEN verdict = 'valid' THEN count(line) END AS records_read,
       CASE WHEN verdict = 'valid' THEN count(defect) END AS records_corrupt
FROM {{notice_verdicts}} n
LEFT JOIN (
    SELECT * FROM {{csv_records}} WHERE line_no > 1 AND entity IN ('employee_master', 'test_master', 'lab_results')
) r USING (object_key)
GROUP BY event_id, n.object_key, verdict
