-- uses: employee_snapshots
-- omits: employee_key
SELECT DISTINCT ON (employee_id) * EXCLUDE (snapshot_date), snapshot_date AS first_seen
FROM employee_snapshots
ORDER BY snapshot_date
