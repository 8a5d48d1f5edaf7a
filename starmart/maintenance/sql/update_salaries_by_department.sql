-- uses: staff_departments
SELECT employee_id, dept_id, salary AS old_salary, round(
    CASE WHEN department = 'sales' THEN salary * 1.05
         WHEN department = 'finance' AND salary < 11500 THEN 11500
         WHEN department = 'it' AND hire_date < '2020-01-01' THEN salary * 1.10
         ELSE salary END, 2)::DECIMAL(12,2) AS salary
FROM staff_departments
