SELECT DISTINCT * FROM (
    SELECT snapshot_date, order_id, product_id, unnest([
        CASE WHEN quantity <= 0 THEN 'quantity_positive' END,
        CASE WHEN unit_price <= 0 THEN 'price_positive' END,
        CASE WHEN discount < 0 OR discount > 1 OR isnan(discount) THEN 'discount_range' END]) AS rule_name,
        quantity, unit_price, discount
    FROM src_order_details
)
WHERE rule_name IS NOT NULL
