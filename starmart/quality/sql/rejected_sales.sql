-- uses: newest_lines, newest_orders, stage_sales, load_dim_product
SELECT order_id, l.product_id,
       CASE WHEN order_id NOT IN (SELECT order_id FROM newest_orders) THEN 'no_order'
            WHEN order_number IS NULL THEN 'incomplete'
            WHEN order_date::DATE <= '1900-01-01' THEN 'too_old'
            WHEN units <= 0 THEN 'quantity'
            WHEN s.unit_price <= 0 THEN 'price'
            WHEN s.discount NOT BETWEEN 0 AND 1 THEN 'discount'
            WHEN customer_id NOT IN (SELECT customer_id FROM src_customers) THEN 'customer'
            WHEN employee_id NOT IN (SELECT employee_id FROM src_employees) THEN 'employee'
            WHEN l.product_id NOT IN (SELECT product_id FROM load_dim_product) THEN 'product'
            WHEN shipper_id NOT IN (SELECT shipper_id FROM src_shippers) THEN 'shipper' END AS reason
FROM newest_lines AS l
LEFT JOIN stage_sales AS s ON order_number = order_id AND s.product_id = l.product_id
WHERE reason IS NOT NULL
