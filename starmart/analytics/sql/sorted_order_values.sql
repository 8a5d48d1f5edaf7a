-- The order values whose percentiles approx_order_value_percentiles estimates.
-- uses: stage_sales
SELECT year, shipper_id, list(value ORDER BY value) AS order_values
FROM (
    SELECT year(order_date)::INT AS year, shipper_id, order_number, sum(amount) AS value FROM stage_sales
    GROUP BY ALL
)
GROUP BY ALL
