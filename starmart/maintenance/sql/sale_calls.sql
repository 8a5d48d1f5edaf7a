-- Each post_sale call once, with its exact total and whether it can be posted.
SELECT DISTINCT call_id, called_at, full_name, details,
       list_sum([d.price::DECIMAL(38,2) * d.quantity FOR d IN details]) AS exact_total,
       full_name IS NOT NULL
           AND coalesce(len([1 FOR d IN details IF d.product IS NULL OR d.quantity IS NULL OR d.price IS NULL]), 0) = 0
           AND coalesce(abs(exact_total), 0) < 100000000 AS is_posted
FROM procedure_calls
WHERE procedure_name = 'post_sale'
