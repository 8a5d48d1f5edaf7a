SELECT * FROM (
    SELECT unnest([
        CASE WHEN town = 'valdorín' THEN 'in_city' WHEN town IS NULL THEN 'no_city' ELSE 'elsewhere' END,
        CASE WHEN age >= 30 THEN 'thirty_plus' END,
        CASE WHEN age BETWEEN 20 AND 35 AND town IN ('valdorín', 'quilmora') THEN 'young_in_cities' END]) AS segment,
        retail_id, upper(full_name) AS customer, age, coalesce(upper(city), 'DESCONOCIDO') AS city
    FROM (SELECT *, lower(rtrim(city, ' ')) AS town FROM retail_customers)
)
WHERE segment IS NOT NULL
