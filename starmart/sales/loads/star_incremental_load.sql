WITH facts AS (
    SELECT branch_id, dealer_id, model_id, date_id, load_no,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM raw_sales
    GROUP BY branch_id, dealer_id, model_id, date_id, load_no
    QUALIFY load_no = max(load_no) OVER (PARTITION BY branch_id, dealer_id, model_id, date_id)
),
branches AS (
    SELECT branch_id,
           first(branch_name ORDER BY load_no DESC, date_id DESC, branch_name DESC) AS branch_name,
           row_number() OVER (ORDER BY min(load_no), branch_id) AS dim_branch_key
    FROM raw_sales WHERE branch_id IS NOT NULL GROUP BY branch_id
),
dealers AS (
    SELECT dealer_id,
           first(dealer_name ORDER BY load_no DESC, date_id DESC, dealer_name DESC) AS dealer_name,
           row_number() OVER (ORDER BY min(load_no), dealer_id) AS dim_dealer_key
    FROM raw_sales WHERE dealer_id IS NOT NULL GROUP BY dealer_id
),
models AS (
    SELECT model_id,
           row_number() OVER (ORDER BY min(load_no), model_id) AS dim_mod_key
    FROM raw_sales WHERE model_id IS NOT NULL GROUP BY model_id
),
dates AS (
    SELECT date_id,
           row_number() OVER (ORDER BY min(load_no), date_id) AS dim_date_key
    FROM raw_sales WHERE date_id IS NOT NULL GROUP BY date_id
)
SELECT branch_id, dealer_id, model_id, date_id, branch_name, dealer_name,
       split_part(model_id, '-', 1) AS model_name, revenue, units_sold,
       revenue / nullif(units_sold, 0) AS revperunit,
       dim_branch_key, dim_dealer_key, dim_mod_key, dim_date_key
FROM facts
LEFT JOIN branches USING (branch_id)
LEFT JOIN dealers USING (dealer_id)
LEFT JOIN models USING (model_id)
LEFT JOIN dates USING (date_id)
