SELECT DISTINCT test_id, order_date, result_id, result_date, (result_date::DATE - order_date::DATE)::DOUBLE AS tat_days
FROM test_master JOIN lab_results USING (test_id)
WHERE result_id IS NOT NULL AND result_date < DATE '2025-07-01' AND tat_days BETWEEN 0 AND 30
