WITH sales AS (
    SELECT *, CASE WHEN sale_year BETWEEN 1900 AND 2099
                   THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM raw_sales
),
checked AS (
    SELECT *,
           coalesce(trim(branch_id, ' '), '') = '' OR coalesce(trim(dealer_id, ' '), '') = ''
               OR coalesce(trim(model_id, ' '), '') = '' OR coalesce(trim(date_id, ' '), '') = ''
               AS missing_id,
           revenue IS NULL OR units_sold IS NULL AS missing_measure,
           coalesce(units_sold <= 0, false) AS bad_units,
           coalesce(revenue < 0, false) AS bad_revenue,
           sale_date IS NULL AS bad_date
    FROM sales
)
SELECT received_at::DATE AS received_date, count(*) AS sale_rows,
       count(*) FILTER (missing_id) AS missing_ids,
       count(*) FILTER (missing_measure OR bad_units OR bad_revenue) AS bad_measures,
       count(*) FILTER (bad_date) AS bad_dates,
       count(*) FILTER (missing_id OR missing_measure OR bad_units OR bad_revenue OR bad_date)
           AS bad_rows,
       bad_rows * 20 > sale_rows AS alert
FROM checked GROUP BY received_date
