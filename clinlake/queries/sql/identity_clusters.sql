WITH RECURSIVE held AS (
    SELECT * FROM {{identifiers}} QUALIFY count(*) OVER (PARTITION BY identifier_type, identifier) <= 10
),
links AS (SELECT DISTINCT a.emp_id AS here, b.emp_id AS there FROM held a JOIN held b USING (identifier_type, identifier)),
reached AS (
    SELECT DISTINCT emp_id, emp_id AS other FROM employee_master WHERE emp_id IS NOT NULL
    UNION
    SELECT emp_id, there FROM reached JOIN links ON here = other
)
SELECT emp_id, min(other) AS master_emp_id, count(*) AS cluster_size FROM reached GROUP BY emp_id
