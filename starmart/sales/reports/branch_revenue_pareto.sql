WITH branches AS (
    SELECT branch_id, sum(revenue)::BIGINT AS revenue
    FROM raw_sales WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING sum(revenue) > 0
)
SELECT *, row_number() OVER w AS branch_rank, sum(revenue) OVER w::BIGINT AS running_revenue,
       sum(revenue) OVER w / sum(revenue) OVER () AS running_share
FROM branches WINDOW w AS (ORDER BY revenue DESC, branch_id)
