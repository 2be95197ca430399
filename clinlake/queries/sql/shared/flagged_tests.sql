SELECT *, coalesce(status IN ('Ordered', 'In Progress') AND order_date < DATE '2025-06-23', false) AS overdue
FROM {{silver_tests}}
