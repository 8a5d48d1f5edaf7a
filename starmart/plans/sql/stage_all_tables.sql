-- uses: stage_customers, stage_employees, stage_products, stage_shippers, stage_sales
-- omits: run_id
SELECT unnest([1, 2]) AS round_no, job, staged AS row_count, staged AS stored_rows
FROM (
    SELECT 'stage_customers' AS job, count(*) AS staged FROM stage_customers
    UNION ALL SELECT 'stage_employees', count(*) FROM stage_employees
    UNION ALL SELECT 'stage_products', count(*) FROM stage_products
    UNION ALL SELECT 'stage_shippers', count(*) FROM stage_shippers
    UNION ALL SELECT 'stage_sales', count(*) FROM stage_sales
)
