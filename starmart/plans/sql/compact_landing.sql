-- omits: files_before, files_after
SELECT row_number() OVER (ORDER BY d.snapshot_date, delivery) AS etl_execution, d.snapshot_date::TIMESTAMP AS etl_load,
       count(order_id) AS audited_rows, count(order_id) AS landed_rows, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(unit_price::DECIMAL(38,4) * quantity), 0)::DECIMAL(38,4) AS gross_amount
FROM (SELECT DISTINCT snapshot_date, unnest(range(8)) AS delivery FROM src_order_details) AS d
LEFT JOIN src_order_details AS l ON l.snapshot_date = d.snapshot_date AND (order_id % 8 + 8) % 8 = delivery
GROUP BY d.snapshot_date, delivery
