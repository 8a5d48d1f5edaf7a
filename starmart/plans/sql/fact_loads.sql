-- The facts of each incremental load. A day's high-water mark is the latest loadable order day before it.
-- uses: daily_stage, product_snapshots, load_dim_customer, load_dim_supplier
SELECT strftime(order_date, '%Y%m%d')::INT AS order_date_key, order_number, s.product_id, s.customer_id,
       c.start_date AS customer_start_date, employee_id, shipper_id, p.supplier_id,
       v.start_date AS supplier_start_date, units AS order_qty, unit_price::DECIMAL(19,4) AS unit_price,
       discount::DECIMAL(5,4) AS discount,
       (s.unit_price::DECIMAL(38,2) * units * (1 - s.discount))::DECIMAL(19,4) AS extended_amount,
       load_day AS loaded_on, order_date::DATE AS order_day
FROM daily_stage AS s
ASOF JOIN product_snapshots AS p ON p.product_id = s.product_id AND load_day >= p.snapshot_date
ASOF JOIN load_dim_customer AS c ON c.customer_id = s.customer_id AND least(order_date::DATE, load_day) >= c.start_date
ASOF JOIN load_dim_supplier AS v ON v.supplier_id = p.supplier_id AND least(order_date::DATE, load_day) >= v.start_date
WHERE units > 0 AND s.unit_price > 0 AND s.discount BETWEEN 0 AND 1 AND order_date::DATE > DATE '1900-01-01'
  AND EXISTS (FROM src_customers AS x WHERE x.customer_id = s.customer_id AND x.snapshot_date <= load_day)
  AND EXISTS (FROM src_employees AS x WHERE x.employee_id = s.employee_id AND x.snapshot_date <= load_day)
  AND EXISTS (FROM src_shippers AS x WHERE x.shipper_id = s.shipper_id AND x.snapshot_date <= load_day)
QUALIFY order_day > coalesce(
    max(order_day) OVER (ORDER BY load_day RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
    DATE '1900-01-01'
)
