-- Product rows of all snapshots whose category and supplier exist on the same day.
SELECT product_id, product_name, category_name, supplier_id, company_name AS supplier_name, quantity_per_unit,
       unit_price, units_in_stock, units_on_order, reorder_level, discontinued, snapshot_date
FROM src_products
JOIN (SELECT DISTINCT * FROM src_categories) USING (category_id, snapshot_date)
JOIN (SELECT DISTINCT * FROM src_suppliers) USING (supplier_id, snapshot_date)
