-- uses: priced_lines, complete_orders, load_dim_customer, load_dim_product, load_dim_supplier
-- omits: fact_sales_key
SELECT strftime(order_date, '%Y%m%d')::INT AS order_date_key, order_id AS order_number, product_id, o.customer_id,
       c.start_date AS customer_start_date, employee_id, shipper_id, p.supplier_id,
       v.start_date AS supplier_start_date, units AS order_qty, unit_price::DECIMAL(19,4) AS unit_price,
       discount::DECIMAL(5,4) AS discount,
       (l.unit_price::DECIMAL(38,2) * units * (1 - l.discount))::DECIMAL(19,4) AS extended_amount,
       snapshot_date AS loaded_on
FROM priced_lines AS l
JOIN complete_orders AS o USING (order_id, snapshot_date)
JOIN load_dim_product AS p USING (product_id)
ASOF JOIN load_dim_customer AS c ON c.customer_id = o.customer_id AND order_date::DATE >= c.start_date
ASOF JOIN load_dim_supplier AS v ON v.supplier_id = p.supplier_id AND order_date::DATE >= v.start_date
WHERE units > 0 AND l.unit_price > 0 AND l.discount BETWEEN 0 AND 1 AND order_date::DATE > DATE '1900-01-01'
  AND employee_id IN (SELECT employee_id FROM src_employees)
  AND shipper_id IN (SELECT shipper_id FROM src_shippers)
QUALIFY order_date_key > coalesce(
    max(order_date_key) OVER (ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0
)
