-- uses: full_load, load_dim_customer
SELECT customer_id, company_name, c.country, count(DISTINCT order_number) AS order_count, count(*) AS line_count,
       sum(order_qty)::BIGINT AS units, sum(extended_amount) AS net_amount, min(order_day) AS first_order_day,
       max(order_day) AS last_order_day
FROM full_load JOIN load_dim_customer AS c USING (customer_id)
WHERE is_current
GROUP BY ALL
