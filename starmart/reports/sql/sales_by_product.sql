-- uses: full_load, load_dim_product
SELECT product_id, p.product_name, p.category_name, supplier_name, count(order_number) AS line_count,
       coalesce(sum(order_qty), 0)::BIGINT AS units, coalesce(sum(extended_amount), 0) AS net_amount,
       coalesce(sum(unit_price::DECIMAL(38,4) * order_qty) - sum(extended_amount), 0) AS discount_amount
FROM load_dim_product AS p LEFT JOIN full_load USING (product_id)
GROUP BY ALL
