WITH facts AS (
    SELECT date_id, load_no = (SELECT max(load_no) FROM raw_sales) AS in_last_load,
           count(*) OVER w AS loads, sum(revenue) AS revenue, sum(units_sold) AS units_sold
    FROM raw_sales
    GROUP BY branch_id, dealer_id, model_id, date_id, load_no
    WINDOW w AS (PARTITION BY branch_id, dealer_id, model_id, date_id)
    QUALIFY load_no = max(load_no) OVER w
)
SELECT date_id, count(*) AS fact_rows, count(*) FILTER (in_last_load AND loads = 1) AS inserted,
       count(*) FILTER (in_last_load AND loads > 1) AS replaced,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM facts GROUP BY date_id
