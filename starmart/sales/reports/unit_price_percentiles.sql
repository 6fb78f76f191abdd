WITH priced AS (
    SELECT split_part(model_id, '-', 1) AS model_name, sale_year, units_sold,
           revenue / units_sold AS price
    FROM raw_sales WHERE revenue > 0 AND units_sold > 0
),
counted AS (
    SELECT *, sum(units_sold) OVER (PARTITION BY model_name, sale_year ORDER BY price) AS cheaper,
           sum(units_sold) OVER (PARTITION BY model_name, sale_year) AS cars
    FROM priced
)
SELECT model_name, sale_year, sum(units_sold)::BIGINT AS units_sold,
       min(price) FILTER (100 * cheaper >= 10 * cars) AS price_p10,
       min(price) FILTER (100 * cheaper >= 50 * cars) AS price_p50,
       min(price) FILTER (100 * cheaper >= 90 * cars) AS price_p90
FROM counted GROUP BY ALL
