-- uses: order_recency_table
SELECT customer_name, product_name, status FROM order_recency_table WHERE status = 'Antiguo'
