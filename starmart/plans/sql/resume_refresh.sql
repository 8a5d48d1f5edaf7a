-- uses: load_dim_customer, load_dim_employee, load_dim_product, load_dim_shipper, load_dim_supplier, fact_loads
SELECT table_name, row_count, members, row_count AS max_key, net_amount::DECIMAL(38,4) AS net_amount
FROM (
    SELECT 'dim_customer' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS members,
           NULL AS net_amount
    FROM load_dim_customer
    UNION ALL SELECT 'dim_employee', count(*), count(DISTINCT employee_id), NULL FROM load_dim_employee
    UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_id), NULL FROM load_dim_product
    UNION ALL SELECT 'dim_shipper', count(*), count(DISTINCT shipper_id), NULL FROM load_dim_shipper
    UNION ALL SELECT 'dim_supplier', count(*), count(DISTINCT supplier_id), NULL FROM load_dim_supplier
    UNION ALL
    SELECT 'fact_sales', count(*), count(DISTINCT order_number), coalesce(sum(extended_amount), 0) FROM fact_loads
)
