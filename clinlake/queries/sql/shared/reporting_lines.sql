WITH RECURSIVE staff AS {{silver_employees}},
boss AS (
    SELECT e.emp_id, b.emp_id AS above FROM staff e JOIN staff b ON e.supervisor = b.emp_id AND e.emp_id <> b.emp_id
),
reached AS (
    SELECT emp_id, above FROM boss
    UNION
    SELECT r.emp_id, b.above FROM reached r JOIN boss b ON r.above = b.emp_id
)
SELECT r.emp_id, r.above, r.above = b.above AS is_direct, r.above NOT IN (SELECT emp_id FROM boss) AS is_head
FROM reached r JOIN boss b USING (emp_id)
