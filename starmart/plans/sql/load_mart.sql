-- uses: load_days, member_changes, load_dim_supplier, fact_loads
-- omits: run_id
SELECT load_day::TIMESTAMP AS etl_load, job, count(*) FILTER (is_new) AS new_rows,
       count(*) FILTER (NOT is_new) AS modified_rows, count(is_new) AS row_count
FROM (
    SELECT load_day, unnest(['load_dim_customer', 'load_dim_employee', 'load_dim_product', 'load_dim_shipper',
                             'load_dim_supplier', 'load_fact_sales']) AS job
    FROM load_days
)
LEFT JOIN (
    SELECT snapshot_date AS load_day, 'load_dim_' || dimension AS job, change_type = 'new' AS is_new
    FROM member_changes WHERE change_type <> 'unchanged'
    UNION ALL SELECT min(snapshot_date), 'load_dim_supplier', true FROM src_suppliers GROUP BY supplier_id
    UNION ALL SELECT end_date, 'load_dim_supplier', false FROM load_dim_supplier
    UNION ALL SELECT loaded_on, 'load_fact_sales', true FROM fact_loads
) USING (load_day, job)
GROUP BY load_day, job
