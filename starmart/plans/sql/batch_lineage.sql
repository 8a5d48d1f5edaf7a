-- uses: land_orders
SELECT etl_execution AS run_id, 'land_orders' AS job, etl_load, count(*) OVER () AS row_count,
       order_id, customer_id, order_date, freight
FROM land_orders
WHERE etl_execution = 2
