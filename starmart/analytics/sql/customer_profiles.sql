-- The three measures by which customers are segmented.
-- uses: stage_sales
SELECT customer_id, (max(max(order_date::DATE)) OVER () - max(order_date::DATE))::INT AS recency_days,
       count(DISTINCT order_number) AS order_count, sum(amount) AS net_amount
FROM stage_sales
GROUP BY customer_id
