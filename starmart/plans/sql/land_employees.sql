SELECT * EXCLUDE (snapshot_date, email, secondary_email, salary, bonus, dept_id),
       snapshot_date::TIMESTAMP AS etl_load, dense_rank() OVER (ORDER BY snapshot_date) AS etl_execution
FROM src_employees
