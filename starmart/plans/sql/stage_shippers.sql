SELECT DISTINCT shipper_id, left(company_name, 40) AS company_name
FROM src_shippers
WHERE snapshot_date = (SELECT max(snapshot_date) FROM src_shippers)
