-- uses: named_products
SELECT DISTINCT product_id, left(product_name, 50) AS product_name,
       TRY_CAST(round(unit_price::DECIMAL(20,4), 2) AS DECIMAL(15,2)) AS unit_price,
       left(category_name, 15) AS category_name, supplier_id, left(supplier_name, 40) AS supplier_name
FROM named_products
WHERE snapshot_date = (SELECT max(snapshot_date) FROM src_products)
