-- uses: shipper_snapshots
-- omits: shipper_key
SELECT DISTINCT ON (shipper_id) * EXCLUDE (snapshot_date) FROM shipper_snapshots ORDER BY snapshot_date DESC
