SELECT retail_id, concat(full_name, ' (', city, ')') AS label, left(full_name, 3) AS initials,
       right(full_name, 3) AS ending, rtrim(full_name, ' ') AS right_trimmed,
       instr(lower(full_name), 'er')::INT AS er_position,
       array_to_string(list_reverse(regexp_extract_all(full_name, '(?s).')), '') AS reversed_name,
       concat_ws('-', city, age) AS code
FROM retail_customers
