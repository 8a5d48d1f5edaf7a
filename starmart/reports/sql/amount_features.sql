-- uses: newest_orders
SELECT order_id, freight, round(freight, 1) AS freight_rounded, ceil(freight)::BIGINT AS freight_ceiling,
       floor(freight)::BIGINT AS freight_floor
FROM newest_orders
