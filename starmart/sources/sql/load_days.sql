-- Every day on which any order-entry table was copied.
SELECT snapshot_date AS load_day FROM src_customers
UNION SELECT snapshot_date FROM src_employees
UNION SELECT snapshot_date FROM src_products
UNION SELECT snapshot_date FROM src_categories
UNION SELECT snapshot_date FROM src_suppliers
UNION SELECT snapshot_date FROM src_shippers
UNION SELECT snapshot_date FROM src_orders
UNION SELECT snapshot_date FROM src_order_details
