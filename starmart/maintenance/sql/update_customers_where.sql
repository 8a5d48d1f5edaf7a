SELECT retail_id,
       CASE WHEN full_name ILIKE 'a%' THEN 'Cliente Premium'
            WHEN full_name ILIKE '%er%' THEN 'silver customer' ELSE full_name END AS full_name,
       CASE WHEN age >= 30 AND lower(rtrim(merged, ' ')) = 'metropoli' THEN age::BIGINT * 2 ELSE age END AS age,
       merged AS city
FROM (
    SELECT *, CASE WHEN lower(rtrim(city, ' ')) IN ('puerto zélmar', 'valdorín', 'brenovik') THEN 'Metropoli'
                   ELSE coalesce(city, 'Sin Ciudad') END AS merged
    FROM retail_customers
)
