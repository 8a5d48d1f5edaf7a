-- A version holds the values of the last snapshot before it ends.
-- uses: customer_snapshots, classify_customer_changes
-- omits: customer_key
SELECT latest.* EXCLUDE (snapshot_date), start_date, end_date, end_date IS NULL AS is_current
FROM (
    SELECT customer_id, CASE change_type WHEN 'new' THEN DATE '1900-01-01' ELSE snapshot_date END AS start_date,
           lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS end_date
    FROM classify_customer_changes
    WHERE change_type IN ('new', 'historical')
) AS version
ASOF JOIN customer_snapshots AS latest
    ON version.customer_id = latest.customer_id AND coalesce(end_date, DATE '9999-12-31') > latest.snapshot_date
