-- uses: reporting_chains, stage_sales
SELECT employee_id, count(*) AS team_size, coalesce(sum(sold) FILTER (member_id = employee_id), 0) AS own_amount,
       coalesce(sum(sold), 0) AS team_amount
FROM reporting_chains
LEFT JOIN (SELECT employee_id AS member_id, sum(amount) AS sold FROM stage_sales GROUP BY ALL) USING (member_id)
GROUP BY employee_id
