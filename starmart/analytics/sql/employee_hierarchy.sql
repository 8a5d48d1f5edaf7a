-- uses: reporting_chains
SELECT employee_id, top_id, CASE WHEN top_id IS NOT NULL THEN above END AS depth, people_below
FROM (
    SELECT member_id AS employee_id, max(employee_id) FILTER (is_top) AS top_id, count(*)::INT - 1 AS above
    FROM reporting_chains GROUP BY member_id
)
JOIN (SELECT employee_id, count(*) - 1 AS people_below FROM reporting_chains GROUP BY employee_id) USING (employee_id)
