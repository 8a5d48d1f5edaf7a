-- uses: order_amounts
SELECT row_number() OVER (ORDER BY amount DESC, order_id)::INT AS place, *
FROM order_amounts WHERE amount IS NOT NULL QUALIFY place <= 100
