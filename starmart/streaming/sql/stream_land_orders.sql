-- omits: etl_execution
FROM src_orders
