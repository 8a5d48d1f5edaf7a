SELECT retail_id, full_name AS source_name, upper(ltrim(full_name, ' ')) AS upper_name, lower(full_name) AS lower_name,
       length(rtrim(full_name, ' '))::INT AS name_length, left(full_name, 3) AS prefix,
       ltrim(full_name, ' ') AS left_trimmed, concat(full_name, ' - ', age) AS name_age,
       upper(regexp_replace(trim(city, ' '), 'quilmora', 'Quil', 'gi')) AS city_normal
FROM retail_customers
