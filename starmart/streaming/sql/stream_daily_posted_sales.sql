-- uses: sale_calls
SELECT called_at::DATE AS sale_day, count(*) FILTER (is_posted) AS posted_calls,
       count(*) FILTER (NOT is_posted) AS refused_calls,
       coalesce(sum(len(details)) FILTER (is_posted), 0)::BIGINT AS detail_count,
       coalesce(sum(exact_total) FILTER (is_posted), 0) AS total_amount
FROM sale_calls
GROUP BY sale_day
