-- uses: full_load
SELECT year, supplier_country, country AS customer_country, count(DISTINCT supplier_id) AS supplier_count,
       count(*) AS line_count, sum(order_qty)::BIGINT AS units, sum(extended_amount) AS net_amount
FROM full_load
GROUP BY ALL
