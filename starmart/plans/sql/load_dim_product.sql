-- uses: product_snapshots
-- omits: product_key
SELECT DISTINCT ON (product_id) * EXCLUDE (snapshot_date) FROM product_snapshots ORDER BY snapshot_date DESC
