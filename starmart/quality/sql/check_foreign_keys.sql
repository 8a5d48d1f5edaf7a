-- uses: source_keys
SELECT table_name, link[1] AS column_name, snapshot_date, link[2] AS missing_id, count(*) AS orphan_rows
FROM (
    SELECT 'src_orders' AS table_name, snapshot_date, unnest([
        ('customer_id', customer_id, 'src_customers'), ('employee_id', employee_id::VARCHAR, 'src_employees'),
        ('ship_via', ship_via::VARCHAR, 'src_shippers')]) AS link
    FROM (SELECT DISTINCT * FROM src_orders)
    UNION ALL
    SELECT 'src_order_details', snapshot_date, unnest([
        ('order_id', order_id::VARCHAR, 'src_orders'), ('product_id', product_id::VARCHAR, 'src_products')])
    FROM (SELECT DISTINCT * FROM src_order_details)
    UNION ALL
    SELECT 'src_products', snapshot_date, unnest([
        ('category_id', category_id::VARCHAR, 'src_categories'),
        ('supplier_id', supplier_id::VARCHAR, 'src_suppliers')])
    FROM (SELECT DISTINCT * FROM src_products)
) AS child
WHERE link[2] IS NOT NULL AND NOT EXISTS (
    FROM source_keys AS parent
    WHERE parent.table_name = link[3] AND parent.key_text = link[2] AND parent.snapshot_date = child.snapshot_date
)
GROUP BY ALL
