-- uses: newest_customers, newest_orders, newest_lines, newest_products
SELECT order_id, product_id, upper(company_name) AS customer_name, coalesce(phone, 'No Disponible') AS phone,
       product_name, CASE WHEN o.snapshot_date - order_date::DATE < 30 THEN 'Reciente' ELSE 'Antiguo' END AS status
FROM newest_customers
JOIN newest_orders AS o USING (customer_id)
JOIN newest_lines USING (order_id)
JOIN newest_products USING (product_id)
