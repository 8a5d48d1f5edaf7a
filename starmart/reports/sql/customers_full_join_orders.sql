-- uses: newest_customers, newest_orders
SELECT c.customer_id, company_name, order_id, freight, o.customer_id AS ordered_by,
       CASE WHEN c.customer_id IS NULL THEN 'order_only' WHEN order_id IS NULL THEN 'customer_only'
            ELSE 'both' END AS side
FROM newest_customers AS c FULL JOIN newest_orders AS o ON c.customer_id = o.customer_id
