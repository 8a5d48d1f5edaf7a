-- uses: staff_departments
SELECT * EXCLUDE (department)
FROM staff_departments
WHERE (department = 'human resources' OR department = 'finance' AND salary < 12000
       OR department = 'sales' AND hire_date >= '2020-01-02') IS NOT TRUE
