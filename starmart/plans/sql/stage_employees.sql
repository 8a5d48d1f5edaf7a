-- uses: newest_employees
SELECT employee_id, left(last_name, 40) AS last_name, left(first_name, 20) AS first_name,
       left(first_name, 20) || ' ' || left(last_name, 40) AS full_name, left(address, 120) AS address,
       left(city, 15) AS city, coalesce(left(region, 15), 'SR') AS region, left(country, 15) AS country,
       left(postal_code, 10) AS postal_code
FROM newest_employees
