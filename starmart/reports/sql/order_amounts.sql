-- The newest orders with quantity times price summed over their lines.
-- uses: newest_orders, newest_lines
SELECT order_id, customer_id, order_date, sum(unit_price::DECIMAL(38,4) * quantity) AS amount
FROM newest_orders LEFT JOIN newest_lines USING (order_id)
GROUP BY ALL
