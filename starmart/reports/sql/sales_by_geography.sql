-- uses: full_load, load_dim_customer
SELECT country, region, city, count(past) AS lines_then, coalesce(sum(past), 0) AS amount_then,
       count(present) AS lines_now, coalesce(sum(present), 0) AS amount_now
FROM (
    SELECT country, region, city, extended_amount AS past, NULL AS present FROM full_load
    UNION ALL
    SELECT c.country, c.region, c.city, NULL, extended_amount
    FROM full_load JOIN load_dim_customer AS c USING (customer_id) WHERE is_current
)
GROUP BY ALL
