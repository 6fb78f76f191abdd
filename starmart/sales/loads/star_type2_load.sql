WITH named AS (
    SELECT branch_id, load_no,
           first(branch_name ORDER BY date_id DESC, branch_name DESC) AS branch_name
    FROM raw_sales WHERE branch_id IS NOT NULL GROUP BY ALL
),
opened AS (
    SELECT * FROM named
    WINDOW w AS (PARTITION BY branch_id ORDER BY load_no)
    QUALIFY row_number() OVER w = 1 OR branch_name IS DISTINCT FROM lag(branch_name) OVER w
),
versions AS (
    SELECT branch_id, branch_name,
           row_number() OVER (ORDER BY load_no, branch_id) AS dim_branch_key,
           load_no AS from_load,
           lead(load_no) OVER (PARTITION BY branch_id ORDER BY load_no) AS to_load
    FROM opened
),
facts AS (
    SELECT branch_id, dealer_id, model_id, date_id, load_no,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM raw_sales
    GROUP BY branch_id, dealer_id, model_id, date_id, load_no
    QUALIFY load_no = max(load_no) OVER (PARTITION BY branch_id, dealer_id, model_id, date_id)
)
SELECT v.*, to_load IS NULL AS is_current, count(f.load_no) AS fact_rows,
       coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM versions v
LEFT JOIN facts f ON f.branch_id = v.branch_id AND f.load_no >= from_load
                 AND f.load_no < coalesce(to_load, 1e10)
GROUP BY ALL
