-- uses: newest_customers, newest_orders
SELECT customer_id,
       unnest(IF(change_count = 1, destination, struct_pack(address, city, region, postal_code, country))),
       coalesce(change_count, 0) AS change_count,
       CASE WHEN change_count > 1 THEN 'conflict' WHEN change_count = 1 THEN 'updated' ELSE 'untouched' END AS outcome
FROM newest_customers
LEFT JOIN (
    SELECT customer_id, count(*) AS change_count, first(destination) AS destination
    FROM (
        SELECT DISTINCT customer_id,
               {address: ship_address, city: ship_city, region: ship_region, postal_code: ship_postal_code,
                country: ship_country} AS destination
        FROM newest_orders WHERE shipped_date IS NULL
    )
    GROUP BY customer_id
) USING (customer_id)
