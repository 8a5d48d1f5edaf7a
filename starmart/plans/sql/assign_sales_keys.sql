-- uses: stage_sales
SELECT order_number, product_id, row_number() OVER (
    ORDER BY order_date >= '2024-01-01',
             customer_id, employee_id, product_id, shipper_id, order_date::DATE, order_number
) AS sales_key
FROM stage_sales
