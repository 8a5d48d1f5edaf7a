-- omits: supplier_key
SELECT supplier_id, unnest(attributes),
       CASE WHEN row_number() OVER timeline = 1 THEN DATE '1900-01-01' ELSE snapshot_date END AS start_date,
       lead(snapshot_date) OVER timeline AS end_date, end_date IS NULL AS is_current
FROM (
    SELECT * FROM (
        SELECT DISTINCT supplier_id, snapshot_date, {
            company_name: left(company_name, 40), contact_name: left(contact_name, 30),
            contact_title: left(contact_title, 30), address: left(address, 60), city: left(city, 15),
            region: coalesce(left(region, 15), 'SR'), postal_code: left(postal_code, 10), country: left(country, 15)
        } AS attributes
        FROM src_suppliers
    )
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY supplier_id ORDER BY snapshot_date)
)
WINDOW timeline AS (PARTITION BY supplier_id ORDER BY snapshot_date)
