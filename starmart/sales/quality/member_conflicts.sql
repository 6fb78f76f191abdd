WITH pairs(dimension, natural_id, attributes) AS (
    SELECT 'branch', branch_id, [branch_name] FROM raw_sales
    UNION ALL SELECT 'dealer', dealer_id, [dealer_name] FROM raw_sales
    UNION ALL SELECT 'model', model_id, [product_name] FROM raw_sales
    UNION ALL SELECT 'date', date_id, [sale_year, sale_month, sale_day]::VARCHAR[] FROM raw_sales
),
counted AS (SELECT *, count(*) AS n FROM pairs WHERE natural_id IS NOT NULL GROUP BY ALL)
SELECT dimension, natural_id, count(*) AS variants, sum(n)::BIGINT AS sale_rows,
       (sum(n) - max(n))::BIGINT AS minority_rows
FROM counted GROUP BY ALL HAVING count(*) > 1
