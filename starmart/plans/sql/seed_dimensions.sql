-- uses: customer_snapshots
-- omits: customer_key
SELECT * EXCLUDE (snapshot_date), DATE '1900-01-01' AS start_date, NULL::DATE AS end_date, true AS is_current
FROM customer_snapshots
WHERE snapshot_date = (SELECT min(snapshot_date) FROM src_customers)
