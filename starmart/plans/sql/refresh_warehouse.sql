-- uses: fact_loads, load_dim_product
SELECT year(order_day)::INT AS year, category_name, count(*) AS line_count, sum(order_qty)::BIGINT AS units,
       sum(extended_amount) AS net_amount
FROM fact_loads JOIN load_dim_product USING (product_id)
GROUP BY ALL
