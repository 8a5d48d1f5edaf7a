-- uses: newest_customers, newest_suppliers
SELECT customer_id, c.country, c.region, count(supplier_id) AS local_suppliers, min(supplier_id) AS first_supplier_id
FROM newest_customers AS c
LEFT JOIN newest_suppliers AS s ON c.country IS NOT DISTINCT FROM s.country AND c.region IS NOT DISTINCT FROM s.region
GROUP BY ALL
