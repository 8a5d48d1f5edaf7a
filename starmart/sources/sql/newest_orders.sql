SELECT DISTINCT * FROM src_orders WHERE snapshot_date = (SELECT max(snapshot_date) FROM src_orders)
