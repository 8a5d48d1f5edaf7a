-- uses: stage_sales
WITH sold AS (
    SELECT product_id, date_trunc('month', order_date) AS month, sum(amount) AS amount FROM stage_sales GROUP BY ALL
), series AS (
    SELECT product_id, last, unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS month
    FROM (SELECT DISTINCT product_id, min(month) OVER () AS first, max(month) OVER () AS last FROM sold)
), fitted AS (
    SELECT product_id, last, unnest([1, 2, 3]) AS ahead, avg(x) AS mean_x, avg(y) AS mean_y,
           CASE WHEN count(*) > 1 THEN regr_slope(y, x) ELSE 0 END AS monthly_trend
    FROM (
        SELECT *, date_diff('month', last, month) AS x, coalesce(amount, 0)::DOUBLE AS y
        FROM series LEFT JOIN sold USING (product_id, month)
    )
    GROUP BY product_id, last
)
SELECT product_id, (last + to_months(ahead))::DATE AS forecast_month, monthly_trend,
       mean_y + monthly_trend * (ahead - mean_x) AS forecast_amount
FROM fitted
