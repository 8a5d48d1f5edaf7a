SELECT year(o_orderdate)::INT AS year, p_type AS category, count(*) AS line_count, sum(units)::BIGINT AS units,
       sum(price::DECIMAL(38,2) * units * (1 - discount))::DECIMAL(38,4) AS net_amount
FROM (
    SELECT *, TRY_CAST(round(l_quantity) AS INT) AS units, TRY_CAST(l_discount::VARCHAR AS DECIMAL(15,2)) AS discount
    FROM lineitem
)
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN (SELECT *, TRY_CAST(p_retailprice::VARCHAR AS DECIMAL(15,2)) AS price FROM part) ON p_partkey = l_partkey
WHERE o_orderdate IS NOT NULL AND units BETWEEN 1 AND 32767 AND price > 0 AND price < 1000000000
  AND discount BETWEEN 0 AND 1
GROUP BY ALL
