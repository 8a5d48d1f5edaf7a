-- uses: csv_records
SELECT TRY_CAST(fields[1] AS BIGINT) AS prd_id, fields[2] AS prd_key, fields[3] AS prd_nm,
       TRY_CAST(fields[4] AS INT) AS prd_cost, fields[5] AS prd_line,
       TRY_CAST(fields[6] AS DATE) AS prd_start_dt, TRY_CAST(fields[7] AS DATE) AS prd_end_dt
FROM csv_records
WHERE starts_with(file_name, 'crm/') AND len(fields) = 7
  AND (fields[1] IS NULL OR regexp_full_match(fields[1], '[+-]?\d+') AND prd_id IS NOT NULL)
  AND (fields[4] IS NULL OR regexp_full_match(fields[4], '[+-]?\d+') AND prd_cost IS NOT NULL)
  AND (fields[6] IS NULL OR regexp_full_match(fields[6], '\d{4}-\d\d-\d\d') AND year(prd_start_dt) > 0)
  AND (fields[7] IS NULL OR regexp_full_match(fields[7], '\d{4}-\d\d-\d\d') AND year(prd_end_dt) > 0)
