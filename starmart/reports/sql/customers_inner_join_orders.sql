-- uses: newest_customers, newest_orders
SELECT customer_id, company_name, order_id, freight FROM newest_customers JOIN newest_orders USING (customer_id)
