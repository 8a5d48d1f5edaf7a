-- uses: source_keys
SELECT *, count(*) AS copies FROM source_keys GROUP BY ALL HAVING copies > 1
