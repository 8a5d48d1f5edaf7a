-- uses: newest_orders
SELECT order_id, order_date, order_date + INTERVAL 10 DAY AS plus_ten_days, quarter(order_date)::INT AS quarter,
       month(order_date)::INT AS month, monthname(order_date) AS month_name, dayname(order_date) AS weekday_name,
       (snapshot_date - order_date::DATE)::INT AS days_elapsed,
       (year(snapshot_date) - year(order_date))::INT AS years_elapsed
FROM newest_orders
