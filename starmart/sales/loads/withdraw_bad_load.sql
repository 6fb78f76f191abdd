WITH written AS (
    SELECT branch_id, dealer_id, model_id, date_id, load_no,
           dense_rank() OVER (ORDER BY load_no DESC) AS age,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM raw_sales GROUP BY branch_id, dealer_id, model_id, date_id, load_no
)
SELECT branch_id, dealer_id, model_id, date_id,
       CASE WHEN min(age) = 1 THEN 'superseded' WHEN max(age) > 2 THEN 'restored'
            ELSE 'removed' END AS outcome,
       first(revenue ORDER BY age) AS revenue_before,
       first(revenue ORDER BY age) FILTER (age != 2) AS revenue_after,
       first(units_sold ORDER BY age) FILTER (age != 2) AS units_after
FROM written GROUP BY branch_id, dealer_id, model_id, date_id
HAVING bool_or(age = 2)
