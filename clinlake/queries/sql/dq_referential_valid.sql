SELECT * FROM test_master WHERE emp_id IN (SELECT emp_id FROM employee_master)
