-- The primary key of every order-entry row, as text.
SELECT 'src_customers' AS table_name, snapshot_date, customer_id AS key_text FROM src_customers
UNION ALL SELECT 'src_employees', snapshot_date, employee_id::VARCHAR FROM src_employees
UNION ALL SELECT 'src_products', snapshot_date, product_id::VARCHAR FROM src_products
UNION ALL SELECT 'src_categories', snapshot_date, category_id::VARCHAR FROM src_categories
UNION ALL SELECT 'src_suppliers', snapshot_date, supplier_id::VARCHAR FROM src_suppliers
UNION ALL SELECT 'src_shippers', snapshot_date, shipper_id::VARCHAR FROM src_shippers
UNION ALL SELECT 'src_orders', snapshot_date, order_id::VARCHAR FROM src_orders
UNION ALL SELECT 'src_order_details', snapshot_date, order_id || '/' || product_id FROM src_order_details
