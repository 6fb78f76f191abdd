WITH facts AS (
    SELECT branch_id, dealer_id, model_id, date_id, load_no,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM raw_sales
    GROUP BY branch_id, dealer_id, model_id, date_id, load_no
    QUALIFY load_no = max(load_no) OVER (PARTITION BY branch_id, dealer_id, model_id, date_id)
)
SELECT dealer_id, split_part(model_id, '-', 1) AS model_name, count(*) AS fact_rows,
       coalesce(sum(revenue), 0)::BIGINT AS revenue,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold, max(load_no) AS last_load
FROM facts GROUP BY ALL
