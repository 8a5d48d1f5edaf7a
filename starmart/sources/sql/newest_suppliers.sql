SELECT DISTINCT * FROM src_suppliers WHERE snapshot_date = (SELECT max(snapshot_date) FROM src_suppliers)
