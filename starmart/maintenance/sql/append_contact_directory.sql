SELECT 'customer' AS kind, customer_id AS source_id, company_name, contact_name, city, phone, NULL::INT AS age
FROM src_customers WHERE snapshot_date = (SELECT max(snapshot_date) FROM src_customers)
UNION ALL
SELECT 'supplier', supplier_id::VARCHAR, company_name, contact_name, city, phone, NULL
FROM src_suppliers WHERE snapshot_date = (SELECT max(snapshot_date) FROM src_suppliers)
UNION ALL
SELECT 'retail', retail_id::VARCHAR, NULL, full_name, city, 'No Disponible', age FROM retail_customers
