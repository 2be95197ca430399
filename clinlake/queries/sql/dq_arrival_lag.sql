WITH lags AS (
    SELECT entity, ingest_ts::DATE AS ingestion_date, happened::DATE <= DATE '1970-01-01' AS is_placeholder,
           CASE WHEN NOT is_placeholder THEN ingestion_date - happened::DATE END AS days
    FROM (
        SELECT 'test_master' AS entity, ingest_ts, order_date AS happened FROM test_master
        UNION ALL SELECT 'lab_results', ingest_ts, result_date FROM lab_results
        UNION ALL SELECT 'incident_master', ingest_ts, incident_date FROM incident_master
    )
)
SELECT entity, ingestion_date, count(*) AS total_rows, count(*) FILTER (days > 7) AS late_rows,
       count(*) FILTER (days < 0) AS future_dated_rows, count(*) FILTER (is_placeholder) AS placeholder_rows,
       quantile_disc(days, 0.95)::INT AS p95_lag_days, max(days)::INT AS max_lag_days
FROM lags
GROUP BY ALL
