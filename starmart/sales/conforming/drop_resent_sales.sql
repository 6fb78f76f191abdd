SELECT branch_id, dealer_id, model_id, revenue, units_sold, date_id, sale_day, sale_month,
       sale_year, branch_name, dealer_name, product_name,
       first(load_no ORDER BY received_at, load_no) AS load_no,
       min(received_at) AS received_at, count(*) AS copies
FROM raw_sales GROUP BY ALL
