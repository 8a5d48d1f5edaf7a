-- uses: fact_loads, load_dim_customer, load_dim_employee, load_dim_product, load_dim_shipper
SELECT member[1] AS dataset, order_month, member[2] AS member_id, member[3] AS member_name, count(*) AS line_count,
       sum(order_qty)::BIGINT AS units, sum(extended_amount) AS net_amount
FROM (
    SELECT date_trunc('month', order_day)::DATE AS order_month, order_qty, extended_amount, unnest([
        ('customer', f.customer_id, present.company_name), ('customer_country', past.country, past.country),
        ('employee', employee_id::VARCHAR, full_name), ('product', product_id::VARCHAR, product_name),
        ('category', category_name, category_name), ('shipper', shipper_id::VARCHAR, s.company_name),
        ('total', 'all', 'All sales')]) AS member
    FROM fact_loads AS f
    JOIN load_dim_customer AS past ON past.customer_id = f.customer_id AND past.start_date = customer_start_date
    JOIN load_dim_customer AS present ON present.customer_id = f.customer_id AND present.is_current
    JOIN load_dim_employee USING (employee_id)
    JOIN load_dim_product USING (product_id)
    JOIN load_dim_shipper AS s USING (shipper_id)
)
GROUP BY ALL
