-- uses: newest_customers
SELECT customer_id, left(contact_name, 40) AS contact_name, left(company_name, 40) AS company_name,
       left(contact_title, 40) AS contact_title, left(address, 60) AS address, left(city, 15) AS city,
       coalesce(left(region, 15), 'SR') AS region, left(country, 15) AS country,
       left(postal_code, 10) AS postal_code
FROM newest_customers
