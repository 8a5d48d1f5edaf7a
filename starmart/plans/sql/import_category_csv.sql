-- uses: csv_records
SELECT fields[1] AS category_id, fields[2] AS category, fields[3] AS subcategory,
       CASE lower(trim(fields[4], ' ')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS maintenance
FROM csv_records
WHERE starts_with(file_name, 'erp/') AND len(fields) = 4
