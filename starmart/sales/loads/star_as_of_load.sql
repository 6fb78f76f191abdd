WITH so_far AS (SELECT * FROM raw_sales WHERE load_no <= 3),
facts AS (
    SELECT branch_id, dealer_id, model_id, date_id, load_no,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM so_far
    GROUP BY branch_id, dealer_id, model_id, date_id, load_no
    QUALIFY load_no = max(load_no) OVER (PARTITION BY branch_id, dealer_id, model_id, date_id)
),
branches AS (
    SELECT branch_id,
           first(branch_name ORDER BY load_no DESC, date_id DESC, branch_name DESC) AS branch_name
    FROM so_far WHERE branch_id IS NOT NULL GROUP BY branch_id
),
dealers AS (
    SELECT dealer_id,
           first(dealer_name ORDER BY load_no DESC, date_id DESC, dealer_name DESC) AS dealer_name
    FROM so_far WHERE dealer_id IS NOT NULL GROUP BY dealer_id
)
SELECT branch_id, dealer_id, model_id, date_id, branch_name, dealer_name, revenue, units_sold
FROM facts
LEFT JOIN branches USING (branch_id)
LEFT JOIN dealers USING (dealer_id)
