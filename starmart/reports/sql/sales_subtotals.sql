-- uses: full_load
SELECT year, quarter(order_day)::INT AS quarter, category_name, count(DISTINCT customer_id) AS customer_count,
       count(*) AS line_count, sum(order_qty)::BIGINT AS units, sum(extended_amount) AS net_amount
FROM full_load
GROUP BY ROLLUP (year, quarter), ROLLUP (category_name)
HAVING line_count > 0
