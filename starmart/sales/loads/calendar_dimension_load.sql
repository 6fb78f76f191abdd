WITH sales AS (
    SELECT *, CASE WHEN sale_year BETWEEN 1900 AND 2099
                   THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM raw_sales
)
SELECT date_id, max(sale_date) AS calendar_date, year(calendar_date)::INTEGER AS calendar_year,
       quarter(calendar_date)::INTEGER AS calendar_quarter,
       month(calendar_date)::INTEGER AS calendar_month,
       isodow(calendar_date)::INTEGER AS iso_weekday,
       count(DISTINCT sale_date) AS dates_seen, row_number() OVER (ORDER BY date_id) AS dim_date_key
FROM sales WHERE date_id IS NOT NULL GROUP BY date_id
