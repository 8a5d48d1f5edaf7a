SELECT retail_id, row_number() OVER (ORDER BY age DESC NULLS LAST, retail_id) AS sort_position,
       upper(full_name) AS customer, age, upper(city) AS city
FROM retail_customers
