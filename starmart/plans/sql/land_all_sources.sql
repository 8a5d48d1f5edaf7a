-- uses: load_days, named_products
-- omits: user_name, machine_name
SELECT row_number() OVER (ORDER BY load_day, job) AS run_id, job, load_day::TIMESTAMP AS etl_load, row_count
FROM (
    SELECT load_day,
           (SELECT count(*) FROM src_customers WHERE snapshot_date = load_day) AS land_customers,
           (SELECT count(*) FROM src_employees WHERE snapshot_date = load_day) AS land_employees,
           (SELECT count(*) FROM src_order_details WHERE snapshot_date = load_day) AS land_order_details,
           (SELECT count(*) FROM src_orders WHERE snapshot_date = load_day) AS land_orders,
           (SELECT count(*) FROM named_products WHERE snapshot_date = load_day) AS land_products,
           (SELECT count(*) FROM src_shippers WHERE snapshot_date = load_day) AS land_shippers
    FROM load_days
) UNPIVOT (row_count FOR job IN (
    land_customers, land_employees, land_order_details, land_orders, land_products, land_shippers
))
