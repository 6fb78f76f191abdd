WITH sales AS (
    SELECT *, CASE WHEN sale_year BETWEEN 1900 AND 2099
                   THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM raw_sales
),
calendar AS (SELECT date_id, max(sale_date) AS calendar_date FROM sales GROUP BY date_id)
SELECT date_trunc('month', calendar_date)::DATE AS month_start,
       split_part(model_id, '-', 1) AS model_name,
       count(DISTINCT [branch_id, dealer_id, model_id, date_id]) AS fact_rows,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM raw_sales LEFT JOIN calendar USING (date_id)
GROUP BY ALL
