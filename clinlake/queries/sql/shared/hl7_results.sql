WITH s AS {{hl7_segments}},
pid AS (SELECT message_id, arg_min(f, segment_no) AS f FROM s WHERE kind = 'PID|' GROUP BY ALL)
SELECT obx.message_id,
       row_number() OVER (PARTITION BY obx.message_id ORDER BY obx.segment_no)::INT AS obx_no,
       obx.f[21][1] AS result_id, obr.f[2][1] AS test_id, pid.f[3][1] AS emp_id, obr.f[4][2] AS test_name,
       obx.f[3][1] AS loinc_code, obx.times[14] AS result_date,
       CASE WHEN coalesce(obx.f[11][1], '') NOT IN ('F', 'C') THEN 'Pending'
            WHEN coalesce(obx.f[8][1], 'N') = 'N' THEN 'Normal' ELSE 'Abnormal' END AS result_status,
       obx.f[5][1] AS result_value, obx.f[6][1] AS units, obx.received_ts
FROM (SELECT * FROM s WHERE kind = 'OBX|') obx
ASOF LEFT JOIN (SELECT * FROM s WHERE kind = 'OBR|') obr
    ON obx.message_id = obr.message_id AND obx.segment_no > obr.segment_no
LEFT JOIN pid ON pid.message_id = obx.message_id
WHERE obx.message_id IN (SELECT message_id FROM s WHERE segment_no = 1 AND f[9][1] = 'ORU')
