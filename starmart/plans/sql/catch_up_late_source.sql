-- uses: load_days, late_delivery_stages, named_products
WITH loaded AS (
    FROM late_delivery_stages AS s
    WHERE units > 0 AND unit_price > 0 AND discount BETWEEN 0 AND 1 AND order_day > DATE '1900-01-01'
      AND EXISTS (FROM named_products AS x WHERE x.product_id = s.product_id AND x.snapshot_date <= load_day)
      AND EXISTS (FROM src_customers AS x WHERE x.customer_id = s.customer_id AND x.snapshot_date <= load_day)
      AND EXISTS (FROM src_employees AS x WHERE x.employee_id = s.employee_id AND x.snapshot_date <= load_day)
      AND EXISTS (FROM src_shippers AS x WHERE x.shipper_id = s.shipper_id AND x.snapshot_date <= load_day)
    QUALIFY (order_day <= max(order_day) OVER (ORDER BY run_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
        IS NOT TRUE
),
phases (shown, last_run) AS (VALUES ('waiting', 'waiting'), ('caught_up', 'caught_up'), ('repeated', 'caught_up')),
facts AS (FROM phases JOIN loaded ON phase <> 'caught_up' OR last_run = 'caught_up'),
staged AS (FROM phases JOIN late_delivery_stages ON phase = last_run),
unloaded AS (FROM staged ANTI JOIN facts USING (shown, order_id, product_id, order_day))
SELECT shown AS phase,
       (SELECT count(*) FROM src_order_details
        WHERE p.shown <> 'waiting' OR snapshot_date < (SELECT max(load_day) FROM load_days)) AS landed_lines,
       (SELECT count(*) FROM staged WHERE shown = p.shown) AS staged_lines,
       (SELECT count(*) FROM unloaded WHERE shown = p.shown) AS unloaded_lines,
       (SELECT count(*) FROM facts WHERE shown = p.shown) AS fact_lines,
       (SELECT coalesce(sum(unit_price::DECIMAL(38,2) * units * (1 - discount)), 0)::DECIMAL(38,4)
        FROM facts WHERE shown = p.shown) AS net_amount,
       (SELECT coalesce(max(order_day), DATE '1900-01-01') FROM facts WHERE shown = p.shown) AS high_water_day
FROM phases AS p
