SELECT f.result_id, f.result_value AS feed_value, s.result_value AS silver_value,
       f.result_status AS feed_status, s.result_status AS silver_status,
       CASE WHEN s.result_id IS NULL THEN 'MISSING'
            WHEN lower(trim(concat(f.emp_id), ' ')) <> lower(trim(concat(s.emp_id), ' ')) THEN 'PATIENT_DIFFERS'
            WHEN lower(f.result_status) <> lower(trim(concat(s.result_status), ' ')) THEN 'STATUS_DIFFERS'
            WHEN lower(trim(concat(f.result_value), ' ')) <> lower(trim(concat(s.result_value), ' ')) THEN 'VALUE_DIFFERS'
            ELSE 'MATCH' END AS verdict
FROM {{hl7_results}} f LEFT JOIN {{silver_results}} s ON s.result_id = f.result_id
WHERE f.result_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.result_id ORDER BY received_ts DESC, message_id DESC, obx_no DESC) = 1
