-- uses: newest_employees
SELECT dept_name, first_name || ' ' || last_name AS full_name, employee_id, salary, hire_date,
       row_number() OVER (ORDER BY dept_name NULLS FIRST, full_name, employee_id) AS line_no
FROM newest_employees JOIN departments USING (dept_id)
