-- Every employee with each employee whom their chain of managers reaches, themselves included.
-- uses: newest_employees
WITH RECURSIVE chain AS (
    SELECT employee_id AS member_id, employee_id, reports_to FROM newest_employees
    UNION
    SELECT member_id, above.employee_id, above.reports_to
    FROM chain JOIN newest_employees AS above ON above.employee_id = chain.reports_to
)
SELECT member_id, employee_id, (reports_to IN (SELECT employee_id FROM newest_employees)) IS NOT TRUE AS is_top
FROM chain
