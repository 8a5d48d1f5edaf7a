-- uses: stage_sales, fact_loads
SELECT date_trunc('month', day)::DATE AS order_month,
       count(staged) AS staged_lines, coalesce(sum(staged), 0)::DECIMAL(38,4) AS staged_amount,
       count(loaded) AS fact_lines, coalesce(sum(loaded), 0)::DECIMAL(38,4) AS fact_amount,
       staged_lines - fact_lines AS line_difference, staged_amount - fact_amount AS amount_difference
FROM (
    SELECT order_date::DATE AS day, amount AS staged, NULL AS loaded FROM stage_sales
    UNION ALL SELECT order_day, NULL, extended_amount FROM fact_loads
)
GROUP BY order_month
