SELECT *, NULL::BIGINT AS call_id FROM retail_customers
UNION ALL (
    SELECT DISTINCT ON (retail_id) retail_id, full_name, age, city, call_id
    FROM procedure_calls ANTI JOIN retail_customers USING (retail_id)
    WHERE procedure_name = 'add_customer' AND retail_id IS NOT NULL
    ORDER BY called_at, call_id
)
