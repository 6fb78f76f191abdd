WITH sales AS (
    SELECT *, CASE WHEN sale_year BETWEEN 1900 AND 2099
                   THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM raw_sales
),
delays AS (SELECT *, (received_at::DATE - sale_date)::INTEGER AS delay FROM sales)
SELECT load_no,
       CASE WHEN delay < 0 THEN 'early' WHEN delay IN (0, 1) THEN 'prompt'
            WHEN delay BETWEEN 2 AND 7 THEN 'week' WHEN delay BETWEEN 8 AND 30 THEN 'month'
            WHEN delay BETWEEN 31 AND 90 THEN 'quarter' WHEN delay > 90 THEN 'older'
            ELSE 'undated' END AS delay_band,
       count(*) AS sale_rows, sum(revenue)::BIGINT AS revenue, max(delay) AS max_delay_days,
       count(*) / sum(count(*)) OVER (PARTITION BY load_no) AS share_of_load
FROM delays GROUP BY load_no, delay_band
