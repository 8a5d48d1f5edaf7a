-- How each snapshot row of the four logged dimensions compares with the member's previous one.
-- uses: classify_customer_changes, customer_snapshots, employee_snapshots, product_snapshots, shipper_snapshots
SELECT 'customer' AS dimension, customer_id AS member_id, snapshot_date, change_type, company_name AS member_name
FROM classify_customer_changes JOIN customer_snapshots USING (customer_id, snapshot_date)
UNION ALL
SELECT dimension, member_id::VARCHAR, snapshot_date,
       CASE WHEN lag(attributes) OVER timeline IS NULL THEN 'new'
            WHEN lag(attributes) OVER timeline IS DISTINCT FROM attributes THEN 'changing'
            ELSE 'unchanged' END,
       attributes[1]
FROM (
    SELECT 'employee' AS dimension, employee_id AS member_id, snapshot_date,
           [full_name, city, region, country] AS attributes
    FROM employee_snapshots
    UNION ALL
    SELECT 'product', product_id, snapshot_date, [product_name, category_name, supplier_id::VARCHAR, supplier_name]
    FROM product_snapshots
    UNION ALL
    SELECT 'shipper', shipper_id, snapshot_date, [company_name] FROM shipper_snapshots
)
WINDOW timeline AS (PARTITION BY dimension, member_id ORDER BY snapshot_date)
