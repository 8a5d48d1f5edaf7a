-- The sales stage of each run when the last day's order lines come only after a first run for that day.
-- uses: load_days, priced_lines, complete_orders
SELECT run_no, phase, load_day, o.order_id, product_id, customer_id, employee_id, shipper_id,
       order_date::DATE AS order_day, units, unit_price, discount
FROM (
    SELECT row_number() OVER (ORDER BY load_day, phase DESC) AS run_no, phase, load_day,
           (SELECT max(snapshot_date) FROM src_orders WHERE snapshot_date <= load_day) AS orders_day,
           (SELECT max(snapshot_date) FROM src_order_details
            WHERE snapshot_date <= load_day - (phase = 'waiting')::INT) AS lines_day
    FROM (
        SELECT load_day,
               unnest(IF(load_day = (SELECT max(load_day) FROM load_days), ['waiting', 'caught_up'], [''])) AS phase
        FROM load_days
    )
)
JOIN complete_orders AS o ON o.snapshot_date = orders_day
JOIN priced_lines AS l ON l.snapshot_date = lines_day AND l.order_id = o.order_id
