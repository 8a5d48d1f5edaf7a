-- uses: named_products
SELECT named_products.* EXCLUDE (snapshot_date), snapshot_date::TIMESTAMP AS etl_load, etl_execution
FROM named_products
JOIN (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS etl_execution
    FROM src_products GROUP BY snapshot_date
) USING (snapshot_date)
