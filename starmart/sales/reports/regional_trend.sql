WITH sales AS (
    SELECT *, CASE WHEN sale_year BETWEEN 1900 AND 2099
                   THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM raw_sales
),
placed AS (SELECT * FROM branch_regions JOIN sales_regions USING (region_id)),
months AS (
    SELECT region_id, region_name, date_trunc('month', sale_date)::DATE AS month_start,
           coalesce(sum(revenue), 0)::BIGINT AS revenue,
           coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM sales LEFT JOIN placed USING (branch_id)
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       (m.revenue - p.revenue) / nullif(p.revenue, 0) AS month_growth,
       (m.revenue - y.revenue) / nullif(y.revenue, 0) AS year_growth,
       sum(m.revenue) OVER (PARTITION BY m.region_id, year(m.month_start)
                            ORDER BY m.month_start)::BIGINT AS revenue_ytd
FROM months m
LEFT JOIN months p ON p.region_id IS NOT DISTINCT FROM m.region_id
                  AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.region_id IS NOT DISTINCT FROM m.region_id
                  AND y.month_start = m.month_start - INTERVAL 12 MONTH
