-- uses: daily_stage, load_days, fact_loads
SELECT order_number, product_id, load_day AS seen_on, high_water_day, order_date,
       (high_water_day - order_date::DATE)::INT AS days_behind, amount
FROM (SELECT DISTINCT ON (order_number, product_id) * FROM daily_stage ORDER BY load_day)
JOIN (
    SELECT load_day,
           coalesce((SELECT max(order_day) FROM fact_loads WHERE loaded_on < load_day), '1900-01-01') AS high_water_day
    FROM load_days
) USING (load_day)
WHERE order_date::DATE <= high_water_day
