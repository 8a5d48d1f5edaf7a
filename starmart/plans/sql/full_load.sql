-- The facts of one full load, with the attributes of their customer, product and supplier.
-- uses: stage_sales, load_dim_customer, load_dim_product, load_dim_supplier
SELECT order_date::DATE AS order_day, year(order_date)::INT AS year, order_number, s.product_id, s.customer_id,
       employee_id, shipper_id, p.supplier_id, units AS order_qty, unit_price, discount,
       (unit_price::DECIMAL(38,2) * units * (1 - discount))::DECIMAL(19,4) AS extended_amount,
       product_name, category_name, c.start_date AS customer_start_date, c.country, c.region, c.city,
       v.start_date AS supplier_start_date, v.country AS supplier_country
FROM stage_sales AS s
JOIN load_dim_product AS p ON p.product_id = s.product_id
ASOF JOIN load_dim_customer AS c ON c.customer_id = s.customer_id AND order_date::DATE >= c.start_date
ASOF JOIN load_dim_supplier AS v ON v.supplier_id = p.supplier_id AND order_date::DATE >= v.start_date
WHERE units > 0 AND unit_price > 0 AND discount BETWEEN 0 AND 1 AND order_date::DATE > DATE '1900-01-01'
  AND employee_id IN (SELECT employee_id FROM src_employees)
  AND shipper_id IN (SELECT shipper_id FROM src_shippers)
