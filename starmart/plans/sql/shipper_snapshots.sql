-- The shippers of all snapshots, cut to the dimension's widths.
SELECT DISTINCT shipper_id, left(company_name, 40) AS company_name, snapshot_date FROM src_shippers
