-- uses: named_products
SELECT DISTINCT snapshot_date, product_id, product_name,
       CASE WHEN category_name IS NULL THEN 'category' ELSE 'supplier' END AS reason
FROM src_products
ANTI JOIN named_products USING (product_id, snapshot_date)
LEFT JOIN src_categories USING (category_id, snapshot_date)
