WITH stays AS (
    SELECT * FROM {{silver_claims}} WHERE claim_type = 'Inpatient' AND emp_id IS NOT NULL AND service_end >= service_start
),
openings AS (
    SELECT DISTINCT emp_id, service_start AS episode_start
    FROM stays s
    WHERE NOT EXISTS (
        SELECT 1 FROM stays e
        WHERE e.emp_id = s.emp_id AND e.service_start < s.service_start AND e.service_end + 1 >= s.service_start
    )
)
SELECT s.emp_id, episode_start, max(service_end) AS episode_end, (episode_end - episode_start)::INT AS episode_days,
       count(*) AS claim_count, coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS paid_total
FROM stays s ASOF JOIN openings o ON s.emp_id = o.emp_id AND s.service_start >= o.episode_start
GROUP BY s.emp_id, episode_start
