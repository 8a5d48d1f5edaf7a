-- uses: fact_loads
-- omits: fact_sales_key
SELECT * EXCLUDE (order_day) FROM fact_loads
