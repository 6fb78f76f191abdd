WITH written AS (
    SELECT load_no, count(*) AS n, coalesce(sum(revenue), 0) AS revenue,
           load_no = max(load_no) OVER (PARTITION BY branch_id, dealer_id, model_id, date_id)
               AS stays
    FROM raw_sales GROUP BY load_no, branch_id, dealer_id, model_id, date_id
)
SELECT load_no, sum(n)::BIGINT AS raw_rows, sum(revenue)::BIGINT AS raw_revenue,
       count(*) AS facts_written, count(*) FILTER (stays) AS facts_current,
       sum(if(stays, revenue, 0))::BIGINT AS current_revenue,
       raw_revenue - current_revenue AS replaced_revenue
FROM written GROUP BY load_no
