WITH years AS (
    SELECT model_id, sale_year,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
           sum(revenue) / sum(units_sold) AS unit_price
    FROM raw_sales
    WHERE model_id IS NOT NULL AND sale_year IS NOT NULL AND revenue > 0 AND units_sold > 0
    GROUP BY ALL
)
SELECT y.*, y.revenue - p.revenue AS revenue_change,
       (y.units_sold - p.units_sold) * p.unit_price AS volume_effect,
       (y.unit_price - p.unit_price) * y.units_sold AS price_effect
FROM years y
LEFT JOIN years p ON p.model_id = y.model_id AND p.sale_year = y.sale_year::BIGINT - 1
