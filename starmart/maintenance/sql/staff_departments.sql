-- The present employees with their department's name in a form that ignores case and trailing spaces.
-- uses: newest_employees
SELECT employee_id, dept_id, salary, hire_date, lower(rtrim(dept_name, ' ')) AS department
FROM newest_employees LEFT JOIN departments USING (dept_id)
