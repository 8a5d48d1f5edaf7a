SELECT DISTINCT * FROM src_products WHERE snapshot_date = (SELECT max(snapshot_date) FROM src_products)
