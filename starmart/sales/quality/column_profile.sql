WITH cells AS (
    SELECT load_no, column_name, cell
    FROM (SELECT load_no, COLUMNS(* EXCLUDE (load_no, received_at))::VARCHAR FROM raw_sales)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
       branch_id, dealer_id, model_id, revenue, units_sold, date_id, sale_day, sale_month,
       sale_year, branch_name, dealer_name, product_name
    ))
),
counted AS (
    SELECT *, count(*) AS n,
           if(regexp_matches(column_name, '_(id|name)$'), 0, try_cast(cell AS BIGINT)) AS number
    FROM cells GROUP BY ALL
)
SELECT load_no, column_name, sum(n)::BIGINT AS row_count,
       sum(if(cell IS NULL, n, 0))::BIGINT AS null_count, count(cell) AS distinct_count,
       first(cell ORDER BY number, cell) FILTER (cell IS NOT NULL) AS min_value,
       first(cell ORDER BY number DESC, cell DESC) FILTER (cell IS NOT NULL) AS max_value,
       first(cell ORDER BY n DESC, number, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(if(cell IS NULL, 0, n)) AS top_count
FROM counted GROUP BY ALL
