WITH sales AS (
    SELECT *, CASE WHEN sale_year BETWEEN 1900 AND 2099
                   THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM raw_sales
),
quarters AS (
    SELECT branch_id, date_trunc('quarter', sale_date)::DATE AS quarter_start,
           coalesce(sum(revenue), 0) AS present
    FROM sales WHERE branch_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
),
bases AS (
    SELECT branch_id, (quarter_start + INTERVAL 1 YEAR)::DATE AS quarter_start, present AS base
    FROM quarters
)
SELECT quarter_start, count(present + base) AS continuing_branches,
       count(*) FILTER (base IS NULL) AS gained_branches,
       count(*) FILTER (present IS NULL) AS lost_branches,
       coalesce(sum(if(base IS NULL, 0, present)), 0)::BIGINT AS continuing_revenue,
       coalesce(sum(if(present IS NULL, 0, base)), 0)::BIGINT AS continuing_base_revenue,
       coalesce(sum(if(base IS NULL, present, 0)), 0)::BIGINT AS gained_revenue,
       coalesce(sum(if(present IS NULL, base, 0)), 0)::BIGINT AS lost_revenue,
       (continuing_revenue - continuing_base_revenue) / nullif(continuing_base_revenue, 0)
           AS like_for_like_growth
FROM quarters FULL JOIN bases USING (branch_id, quarter_start)
GROUP BY quarter_start HAVING count(present) > 0
