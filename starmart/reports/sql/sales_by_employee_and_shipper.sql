-- uses: full_load, load_dim_employee, load_dim_shipper
SELECT year, employee_id, shipper_id, full_name AS employee_name, company_name AS shipper_name, count(*) AS line_count,
       sum(order_qty)::BIGINT AS units, sum(extended_amount) AS net_amount,
       coalesce(sum(extended_amount) FILTER (isodow(order_day) > 5), 0) AS weekend_amount
FROM full_load JOIN load_dim_employee USING (employee_id) JOIN load_dim_shipper USING (shipper_id)
GROUP BY ALL
