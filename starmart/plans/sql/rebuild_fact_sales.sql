-- uses: full_load
-- omits: fact_sales_key
SELECT strftime(order_day, '%Y%m%d')::INT AS order_date_key, order_number, product_id, customer_id,
       customer_start_date, employee_id, shipper_id, supplier_id, supplier_start_date, order_qty,
       unit_price::DECIMAL(19,4) AS unit_price, discount::DECIMAL(5,4) AS discount, extended_amount
FROM full_load
