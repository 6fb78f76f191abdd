WITH written AS (
    SELECT load_no, branch_id, dealer_id, model_id, date_id,
           sum(revenue)::BIGINT AS new_revenue, sum(units_sold)::BIGINT AS new_units
    FROM raw_sales GROUP BY ALL
)
SELECT load_no, branch_id, dealer_id, model_id, date_id,
       if(row_number() OVER w = 1, 'insert', 'update') AS change_type,
       lag(new_revenue) OVER w AS old_revenue, lag(new_units) OVER w AS old_units,
       new_revenue, new_units
FROM written
WINDOW w AS (PARTITION BY branch_id, dealer_id, model_id, date_id ORDER BY load_no)
QUALIFY change_type = 'insert' OR old_revenue IS DISTINCT FROM new_revenue
     OR old_units IS DISTINCT FROM new_units
