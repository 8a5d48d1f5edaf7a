SELECT strftime(date, '%Y%m%d')::INT AS date_key, date, day(date)::SMALLINT AS day, month(date)::SMALLINT AS month,
       monthname(date) AS month_name, quarter(date)::SMALLINT AS quarter, year(date)::SMALLINT AS year,
       weekofyear(date)::SMALLINT AS week_of_year, isodow(date) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(
        min(order_date)::DATE, make_date(least(year(max(order_date)) + 2, 9999), 12, 31), INTERVAL 1 DAY
    ))::DATE AS date
    FROM src_orders
)
