-- The lines of all snapshots whose numbers fit the stage, rounded as it rounds them.
SELECT * FROM (
    SELECT order_id, product_id, snapshot_date, quantity::INT AS units,
           TRY_CAST(round(unit_price::DECIMAL(20,4), 2) AS DECIMAL(15,2)) AS unit_price,
           TRY_CAST(round(rate, 2) AS DECIMAL(15,2)) AS discount,
           TRY(round(unit_price::DECIMAL(38,4) * quantity * (1 - rate), 2)::DECIMAL(15,2)) AS amount
    FROM (SELECT DISTINCT *, TRY_CAST(discount::DOUBLE AS DECIMAL(20,4)) AS rate FROM src_order_details)
)
WHERE unit_price IS NOT NULL AND discount IS NOT NULL AND amount IS NOT NULL
