-- The last of: the original row or the add that succeeded, and every update made after it.
-- uses: add_customers
WITH arrivals AS (
    SELECT add_customers.*, called_at
    FROM add_customers LEFT JOIN (SELECT DISTINCT call_id, called_at FROM procedure_calls) USING (call_id)
)
SELECT DISTINCT ON (retail_id) retail_id, full_name, age, city, call_id
FROM (
    FROM arrivals
    UNION ALL BY NAME
    SELECT u.* FROM procedure_calls AS u JOIN arrivals AS a USING (retail_id)
    WHERE procedure_name = 'update_customer'
      AND (a.call_id IS NULL OR (u.called_at, u.call_id) > (a.called_at, a.call_id))
)
ORDER BY called_at DESC NULLS LAST, call_id DESC
