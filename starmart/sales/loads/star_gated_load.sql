WITH cleansed AS (
    SELECT nullif(trim(COLUMNS('.*_id$|.*_name$'), ' ' || chr(9) || chr(13) || chr(10)), '') AS '\0',
           revenue, units_sold, sale_year, sale_month, sale_day, load_no
    FROM raw_sales
),
sales AS (
    SELECT *,
           coalesce(branch_id || dealer_id || model_id || date_id IS NOT NULL
                    AND revenue >= 0 AND units_sold > 0 AND sale_year BETWEEN 1900 AND 2099
                    AND try(make_date(sale_year, sale_month, sale_day)) IS NOT NULL, false) AS passes
    FROM cleansed
),
counts AS (
    SELECT branch_id, dealer_id, model_id, date_id,
           count(*) FILTER (passes) AS passed_rows, count(*) FILTER (NOT passes) AS quarantined_rows,
           max(load_no) FILTER (passes) AS fact_load
    FROM sales GROUP BY ALL
),
facts AS (
    SELECT branch_id, dealer_id, model_id, date_id, load_no AS fact_load,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM sales WHERE passes GROUP BY ALL
),
branches AS (
    SELECT branch_id,
           first(branch_name ORDER BY load_no DESC, date_id DESC, branch_name DESC) AS branch_name
    FROM sales WHERE passes GROUP BY branch_id
),
dealers AS (
    SELECT dealer_id,
           first(dealer_name ORDER BY load_no DESC, date_id DESC, dealer_name DESC) AS dealer_name
    FROM sales WHERE passes GROUP BY dealer_id
),
named AS (FROM facts JOIN branches USING (branch_id) JOIN dealers USING (dealer_id))
FROM counts LEFT JOIN named USING (branch_id, dealer_id, model_id, date_id, fact_load)
