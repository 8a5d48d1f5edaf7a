-- uses: sale_calls
-- omits: detail_id
SELECT sale_id, call_id, called_at AS sold_at, full_name AS customer, exact_total::DECIMAL(10,2) AS total,
       unnest(CASE WHEN len(details) > 0 THEN details ELSE [NULL] END, recursive := true)
FROM (SELECT *, row_number() OVER (ORDER BY called_at, call_id) AS sale_id FROM sale_calls WHERE is_posted)
