-- uses: named_products, stage_customers, stage_employees, stage_products, stage_shippers, stage_sales, resume_refresh
SELECT layer, table_name, IF(layer = 'landing', row_count, 0) AS rows_after_drop, row_count,
       net_amount::DECIMAL(38,4) AS net_amount
FROM (
    SELECT 'mart' AS layer, table_name, row_count, net_amount FROM resume_refresh
    UNION ALL SELECT 'landing', 'customers', count(*), NULL FROM src_customers
    UNION ALL SELECT 'landing', 'employees', count(*), NULL FROM src_employees
    UNION ALL SELECT 'landing', 'order_details', count(*), NULL FROM src_order_details
    UNION ALL SELECT 'landing', 'orders', count(*), NULL FROM src_orders
    UNION ALL SELECT 'landing', 'products', count(*), NULL FROM named_products
    UNION ALL SELECT 'landing', 'shippers', count(*), NULL FROM src_shippers
    UNION ALL SELECT 'stage', 'customers', count(*), NULL FROM stage_customers
    UNION ALL SELECT 'stage', 'employees', count(*), NULL FROM stage_employees
    UNION ALL SELECT 'stage', 'products', count(*), NULL FROM stage_products
    UNION ALL SELECT 'stage', 'shippers', count(*), NULL FROM stage_shippers
    UNION ALL SELECT 'stage', 'sales', count(*), coalesce(sum(amount), 0)::DECIMAL(38,4) FROM stage_sales
)
