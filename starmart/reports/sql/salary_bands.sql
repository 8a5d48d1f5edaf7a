-- uses: newest_employees
SELECT employee_id, upper(first_name || ' ' || last_name) AS full_name, salary,
       CASE WHEN salary >= 10000 THEN 'Alto' WHEN salary >= 5000 AND salary <= 9999 THEN 'Medio'
            ELSE 'Bajo' END AS band,
       nullif(salary, 0) AS nonzero_salary, bonus / nonzero_salary AS bonus_ratio
FROM newest_employees
