-- The products of all snapshots, cut to the dimension's widths.
-- uses: named_products
SELECT DISTINCT product_id, left(product_name, 40) AS product_name, left(category_name, 15) AS category_name,
       supplier_id, left(supplier_name, 40) AS supplier_name, snapshot_date
FROM named_products
