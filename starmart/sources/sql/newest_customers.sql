SELECT DISTINCT * FROM src_customers WHERE snapshot_date = (SELECT max(snapshot_date) FROM src_customers)
