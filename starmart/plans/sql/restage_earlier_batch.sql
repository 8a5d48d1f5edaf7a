-- uses: priced_lines, complete_orders
SELECT order_id AS order_number, product_id, customer_id, employee_id, shipper_id, order_date,
       units, unit_price, discount, amount
FROM complete_orders AS o
JOIN priced_lines AS l USING (order_id)
WHERE o.snapshot_date = (
        SELECT min(day) FROM (SELECT DISTINCT snapshot_date AS day FROM src_orders ORDER BY day DESC LIMIT 2))
  AND l.snapshot_date = (
        SELECT min(day) FROM (SELECT DISTINCT snapshot_date AS day FROM src_order_details ORDER BY day DESC LIMIT 2))
