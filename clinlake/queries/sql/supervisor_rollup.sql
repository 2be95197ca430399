SELECT above AS emp_id, count(DISTINCT l.emp_id) FILTER (is_direct) AS direct_reports,
       count(DISTINCT l.emp_id) AS all_reports, count(test_id) AS tests, count(*) FILTER (overdue) AS overdue_tests
FROM {{reporting_lines}} l LEFT JOIN {{flagged_tests}} t ON t.emp_id = l.emp_id
WHERE above <> l.emp_id
GROUP BY above
