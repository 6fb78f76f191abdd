WITH ids(dimension, natural_id) AS (
    SELECT 'branch', branch_id FROM raw_sales
    UNION ALL SELECT 'dealer', dealer_id FROM raw_sales
    UNION ALL SELECT 'model', model_id FROM raw_sales
    UNION ALL SELECT 'date', date_id FROM raw_sales
)
SELECT dimension, natural_id, count(*) AS rows_estimate,
       (SELECT count(*) FROM raw_sales) AS total_rows
FROM ids WHERE natural_id IS NOT NULL
GROUP BY dimension, natural_id HAVING 100 * count(*) >= (SELECT count(*) FROM raw_sales)
