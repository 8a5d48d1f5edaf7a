-- uses: full_load
SELECT year, category_name,
       row_number() OVER (PARTITION BY year, category_name ORDER BY net_amount DESC, product_id)::INT AS place,
       product_id, product_name, net_amount,
       net_amount / nullif(sum(net_amount) OVER (PARTITION BY year, category_name), 0) AS share
FROM (
    SELECT year, category_name, product_id, product_name, sum(extended_amount) AS net_amount FROM full_load
    GROUP BY ALL
)
QUALIFY place <= 10
