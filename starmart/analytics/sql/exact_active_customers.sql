-- The exact figures that approx_active_customers estimates.
-- uses: newest_orders
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, ship_country, count(*) AS order_count,
       count(DISTINCT customer_id) AS active_customers
FROM newest_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND ship_country IS NOT NULL
GROUP BY ROLLUP (year, month), ROLLUP (ship_country)
HAVING order_count > 0
