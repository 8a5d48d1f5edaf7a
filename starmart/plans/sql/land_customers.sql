SELECT * EXCLUDE (snapshot_date), snapshot_date::TIMESTAMP AS etl_load,
       dense_rank() OVER (ORDER BY snapshot_date) AS etl_execution
FROM src_customers
