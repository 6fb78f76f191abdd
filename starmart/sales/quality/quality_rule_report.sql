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
),
keyed AS (
    SELECT load_no, missing_id, missing_measure, bad_units, bad_revenue, bad_date,
           count(*) OVER (PARTITION BY load_no, branch_id, dealer_id, model_id, date_id) > 1
               AS repeated_key
    FROM checked
)
SELECT load_no, rule_name, count(*) AS checked_rows, count(*) FILTER (broken) AS violations,
       violations / checked_rows AS violation_rate
FROM (UNPIVOT keyed ON COLUMNS(* EXCLUDE (load_no)) INTO NAME rule_name VALUE broken)
GROUP BY load_no, rule_name
