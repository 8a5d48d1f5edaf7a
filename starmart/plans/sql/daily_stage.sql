-- The sales stage as it stands on each load day.
-- uses: load_days, priced_lines, complete_orders
SELECT load_day, o.order_id AS order_number, product_id, customer_id, employee_id, shipper_id, order_date,
       units, unit_price, discount, amount
FROM (
    SELECT load_day,
           (SELECT max(snapshot_date) FROM src_orders WHERE snapshot_date <= load_day) AS orders_day,
           (SELECT max(snapshot_date) FROM src_order_details WHERE snapshot_date <= load_day) AS lines_day
    FROM load_days
)
JOIN complete_orders AS o ON o.snapshot_date = orders_day
JOIN priced_lines AS l ON l.snapshot_date = lines_day AND l.order_id = o.order_id
