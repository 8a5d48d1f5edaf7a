-- uses: employee_snapshots
-- omits: employee_key
SELECT DISTINCT ON (employee_id) * EXCLUDE (snapshot_date) FROM employee_snapshots ORDER BY snapshot_date DESC
