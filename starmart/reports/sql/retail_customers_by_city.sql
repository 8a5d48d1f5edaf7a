SELECT city, grouping(city) = 1 AS is_total, count(*) AS customers, count(age) AS known_ages,
       avg(age) AS average_age, min(age) AS youngest, max(age) AS oldest
FROM (SELECT upper(rtrim(city, ' ')) AS city, age FROM retail_customers)
GROUP BY ROLLUP (city)
HAVING customers > 0
