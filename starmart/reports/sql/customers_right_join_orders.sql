-- uses: newest_customers, newest_orders
SELECT c.customer_id, company_name, order_id, freight
FROM newest_customers AS c RIGHT JOIN newest_orders AS o ON c.customer_id = o.customer_id
