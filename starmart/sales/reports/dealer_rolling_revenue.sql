WITH sales AS (
    SELECT *, CASE WHEN sale_year BETWEEN 1900 AND 2099
                   THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM raw_sales
),
days AS (
    SELECT dealer_id, sale_date, coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM sales WHERE dealer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
)
SELECT d.dealer_id, d.sale_date, d.revenue,
       sum(e.revenue) FILTER (d.sale_date - e.sale_date < 7)::BIGINT AS revenue_7d,
       sum(e.revenue) FILTER (d.sale_date - e.sale_date < 30)::BIGINT AS revenue_30d,
       sum(e.revenue)::BIGINT AS revenue_365d,
       count(*) FILTER (d.sale_date - e.sale_date < 30) AS active_days_30d
FROM days d
JOIN days e ON d.dealer_id = e.dealer_id AND e.sale_date BETWEEN d.sale_date - 364 AND d.sale_date
GROUP BY ALL
