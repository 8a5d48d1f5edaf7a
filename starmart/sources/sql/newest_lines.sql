SELECT DISTINCT * FROM src_order_details
WHERE snapshot_date = (SELECT max(snapshot_date) FROM src_order_details)
