WITH days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER timeline AS previous, lead(snapshot_date) OVER timeline AS next
    FROM src_orders GROUP BY snapshot_date WINDOW timeline AS (ORDER BY snapshot_date)
), dated AS (
    SELECT DISTINCT * FROM src_orders JOIN days USING (snapshot_date)
)
SELECT coalesce(b.snapshot_date, a.next) AS snapshot_date, coalesce(a.order_id, b.order_id) AS order_id,
       CASE WHEN a.order_id IS NULL THEN 'added' WHEN b.order_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           CASE WHEN a.customer_id IS DISTINCT FROM b.customer_id THEN 'customer_id' END,
           CASE WHEN a.employee_id IS DISTINCT FROM b.employee_id THEN 'employee_id' END,
           CASE WHEN a.order_date IS DISTINCT FROM b.order_date THEN 'order_date' END,
           CASE WHEN a.required_date IS DISTINCT FROM b.required_date THEN 'required_date' END,
           CASE WHEN a.shipped_date IS DISTINCT FROM b.shipped_date THEN 'shipped_date' END,
           CASE WHEN a.ship_via IS DISTINCT FROM b.ship_via THEN 'ship_via' END,
           CASE WHEN a.freight IS DISTINCT FROM b.freight THEN 'freight' END,
           CASE WHEN a.ship_name IS DISTINCT FROM b.ship_name THEN 'ship_name' END,
           CASE WHEN a.ship_address IS DISTINCT FROM b.ship_address THEN 'ship_address' END,
           CASE WHEN a.ship_city IS DISTINCT FROM b.ship_city THEN 'ship_city' END,
           CASE WHEN a.ship_region IS DISTINCT FROM b.ship_region THEN 'ship_region' END,
           CASE WHEN a.ship_postal_code IS DISTINCT FROM b.ship_postal_code THEN 'ship_postal_code' END,
           CASE WHEN a.ship_country IS DISTINCT FROM b.ship_country THEN 'ship_country' END
       ) END AS changed_columns
FROM (FROM dated WHERE next IS NOT NULL) AS a
FULL JOIN (FROM dated WHERE previous IS NOT NULL) AS b ON a.order_id = b.order_id AND a.next = b.snapshot_date
WHERE changed_columns IS DISTINCT FROM ''
