-- The employees of all snapshots, cut to the dimension's widths.
SELECT DISTINCT employee_id, left(first_name, 20) || ' ' || left(last_name, 40) AS full_name,
       left(city, 15) AS city, coalesce(left(region, 15), 'SR') AS region, left(country, 15) AS country,
       snapshot_date
FROM src_employees
