-- uses: order_amounts
SELECT customer_id, count(*) AS order_count, sum(amount) AS total_amount, avg(amount) AS average_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM order_amounts
GROUP BY customer_id
