FROM retail_customers
EXCEPT
FROM retail_customers WHERE age BETWEEN 25 AND 30 OR right(full_name, 1) IN ('r', 'R')
