SELECT DISTINCT table_name, snapshot_date, row_id, cell[1] AS column_name,
       CASE WHEN cell[3] IS NULL THEN 'missing' ELSE 'too_long' END AS problem, length(cell[2])::INT AS text_length
FROM (
    SELECT 'src_customers' AS table_name, snapshot_date, customer_id AS row_id, unnest([
        ('company_name', company_name, 40), ('contact_name', contact_name, 30), ('contact_title', contact_title, 30),
        ('address', address, 60), ('city', city, 15), ('region', region, 15), ('postal_code', postal_code, 10),
        ('country', country, 15)]) AS cell
    FROM src_customers
    UNION ALL
    SELECT 'src_orders', snapshot_date, order_id::VARCHAR, unnest([
        ('ship_name', ship_name, 40), ('ship_address', ship_address, 60), ('ship_city', ship_city, 15),
        ('ship_region', ship_region, 15), ('ship_postal_code', ship_postal_code, 10),
        ('ship_country', ship_country, 15), ('customer_id', customer_id, NULL),
        ('employee_id', employee_id::VARCHAR, NULL), ('order_date', order_date::VARCHAR, NULL),
        ('ship_via', ship_via::VARCHAR, NULL)])
    FROM src_orders
)
WHERE length(cell[2]) > cell[3] OR (cell[3] IS NULL AND cell[2] IS NULL)
