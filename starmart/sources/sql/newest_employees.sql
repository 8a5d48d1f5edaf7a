SELECT DISTINCT * FROM src_employees WHERE snapshot_date = (SELECT max(snapshot_date) FROM src_employees)
