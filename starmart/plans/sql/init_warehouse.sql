SELECT layer, table_name,
       CASE WHEN layer = 'landing' AND table_name = 'shippers' THEN (SELECT count(*) FROM src_shippers)
            ELSE 0 END AS row_count
FROM (
    SELECT layer, unnest(names) AS table_name
    FROM (VALUES
        ('metadata', ['etl_execution']),
        ('landing', ['customers', 'employees', 'order_details', 'orders', 'products', 'shippers']),
        ('stage', ['customers', 'employees', 'products', 'sales', 'shippers']),
        ('mart', ['dim_customer', 'dim_date', 'dim_employee', 'dim_product', 'dim_shipper', 'dim_supplier',
                  'fact_sales'])
    ) AS layers (layer, names)
)
