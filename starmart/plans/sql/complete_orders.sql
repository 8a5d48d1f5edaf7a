-- The orders of all snapshots that have everything a sale needs.
SELECT DISTINCT order_id, customer_id, employee_id, ship_via AS shipper_id, order_date, snapshot_date
FROM src_orders
WHERE customer_id IS NOT NULL AND employee_id IS NOT NULL AND ship_via IS NOT NULL AND order_date IS NOT NULL
