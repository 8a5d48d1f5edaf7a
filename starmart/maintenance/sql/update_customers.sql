SELECT DISTINCT ON (retail_id) retail_id, full_name, age, city, call_id
FROM (
    FROM retail_customers
    UNION ALL BY NAME
    FROM procedure_calls SEMI JOIN retail_customers USING (retail_id) WHERE procedure_name = 'update_customer'
)
ORDER BY called_at DESC NULLS LAST, call_id DESC
