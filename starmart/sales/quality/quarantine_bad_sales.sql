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
SELECT branch_id, dealer_id, model_id, revenue, units_sold, date_id, sale_day, sale_month,
       sale_year, branch_name, dealer_name, product_name, load_no, received_at,
       concat_ws(',',
           if(missing_id, 'missing_id', NULL),
           if(missing_measure, 'missing_measure', NULL),
           if(bad_units, 'bad_units', NULL),
           if(bad_revenue, 'bad_revenue', NULL),
           if(bad_date, 'bad_date', NULL)
       ) AS reasons
FROM checked
WHERE missing_id OR missing_measure OR bad_units OR bad_revenue OR bad_date
