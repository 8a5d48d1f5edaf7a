-- uses: order_amounts
SELECT customer_id, sum(amount) AS total_amount
FROM order_amounts WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING total_amount > 5000
