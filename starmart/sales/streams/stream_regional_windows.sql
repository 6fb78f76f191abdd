WITH copies AS (
    SELECT *, received_at::DATE - to_days(unnest(range(7))::INTEGER) AS window_start
    FROM raw_sales LEFT JOIN branch_regions USING (branch_id)
)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, region_id, count(*) AS sale_rows,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM copies GROUP BY ALL
