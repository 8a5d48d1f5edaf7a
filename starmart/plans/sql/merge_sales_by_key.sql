-- uses: daily_stage
SELECT order_number, product_id, unnest(arg_max(line, load_day)), min(load_day) AS first_loaded,
       max(load_day) AS last_changed, count(*)::INT - 1 AS revisions
FROM (
    SELECT order_number, product_id, load_day,
           struct_pack(customer_id, employee_id, shipper_id, order_date, units, unit_price, discount, amount) AS line
    FROM daily_stage
    QUALIFY line IS DISTINCT FROM lag(line) OVER (PARTITION BY order_number, product_id ORDER BY load_day)
)
GROUP BY order_number, product_id
