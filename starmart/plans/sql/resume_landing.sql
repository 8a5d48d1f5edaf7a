-- omits: etl_execution
SELECT snapshot_date::TIMESTAMP AS etl_load, count(*) AS landed_rows, sum(quantity)::BIGINT AS units,
       count(*) AS audited_rows
FROM src_order_details
GROUP BY snapshot_date
