-- uses: customer_snapshots
SELECT now.customer_id, now.snapshot_date,
       CASE WHEN was.customer_id IS NULL THEN 'new'
            WHEN [now.city, now.region, now.country] IS DISTINCT FROM [was.city, was.region, was.country]
                THEN 'historical'
            WHEN [now.company_name, now.contact_name, now.contact_title, now.address, now.postal_code]
                IS DISTINCT FROM [was.company_name, was.contact_name, was.contact_title, was.address, was.postal_code]
                THEN 'changing'
            ELSE 'unchanged' END AS change_type
FROM customer_snapshots AS now
ASOF LEFT JOIN customer_snapshots AS was ON now.customer_id = was.customer_id AND now.snapshot_date > was.snapshot_date
