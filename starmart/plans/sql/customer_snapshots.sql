-- The customers of all snapshots, cut to the dimension's widths.
SELECT DISTINCT customer_id, left(company_name, 40) AS company_name, left(contact_name, 30) AS contact_name,
       left(contact_title, 30) AS contact_title, left(address, 60) AS address, left(city, 15) AS city,
       coalesce(left(region, 15), 'SR') AS region, left(postal_code, 10) AS postal_code,
       left(country, 15) AS country, snapshot_date
FROM src_customers
