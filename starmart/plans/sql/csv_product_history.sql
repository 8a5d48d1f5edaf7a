-- uses: import_product_csv, import_category_csv
SELECT prd_key, prd_start_dt AS start_date,
       lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt) AS end_date,
       end_date IS NULL AS is_current, prd_id, prd_nm, prd_cost, category_id, category, subcategory
FROM (
    SELECT DISTINCT ON (prd_key, prd_start_dt) *, replace(left(prd_key, 5), '-', '_') AS category_id
    FROM import_product_csv
    WHERE prd_id IS NOT NULL AND prd_key IS NOT NULL AND prd_start_dt IS NOT NULL
    ORDER BY prd_id DESC, prd_nm NULLS FIRST, prd_cost NULLS FIRST
)
LEFT JOIN (
    SELECT DISTINCT ON (category_id) * FROM import_category_csv ORDER BY category NULLS FIRST, subcategory NULLS FIRST
) USING (category_id)
