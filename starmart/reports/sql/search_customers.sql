SELECT name_pattern, retail_id, full_name
FROM (SELECT *, unnest(['A%', '%er%', '%r', '_el%']) AS name_pattern FROM retail_customers)
WHERE full_name ILIKE name_pattern
