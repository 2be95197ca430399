WITH judged AS (
    SELECT time_bucket(INTERVAL 6 HOUR, ingest_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
           (test_id IS NOT NULL AND emp_id IS NOT NULL AND order_date::DATE <= ingest_ts::DATE
            AND status IN ('Ordered', 'In Progress', 'Completed', 'Cancelled')) IS NOT TRUE AS rejected
    FROM test_master
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS total_rows,
       count(*) FILTER (rejected) AS rejected_rows, rejected_rows / total_rows AS reject_rate
FROM judged
GROUP BY window_start
HAVING 20 * rejected_rows > total_rows
