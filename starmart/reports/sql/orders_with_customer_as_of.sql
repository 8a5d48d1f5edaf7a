-- uses: newest_orders, load_dim_customer
SELECT order_id, o.customer_id, order_date, start_date, is_current, address, city, region, country
FROM newest_orders AS o
ASOF LEFT JOIN load_dim_customer AS c ON c.customer_id = o.customer_id AND order_date::DATE >= start_date
