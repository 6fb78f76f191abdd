WITH earlier AS (SELECT * FROM raw_sales WHERE load_no < (SELECT max(load_no) FROM raw_sales)),
earlier_facts AS (
    SELECT branch_id, dealer_id, model_id, date_id, load_no,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM earlier
    GROUP BY branch_id, dealer_id, model_id, date_id, load_no
    QUALIFY load_no = max(load_no) OVER (PARTITION BY branch_id, dealer_id, model_id, date_id)
),
facts AS (
    SELECT branch_id, dealer_id, model_id, date_id, load_no,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM raw_sales
    GROUP BY branch_id, dealer_id, model_id, date_id, load_no
    QUALIFY load_no = max(load_no) OVER (PARTITION BY branch_id, dealer_id, model_id, date_id)
),
finished AS (
    SELECT 'factsales' AS table_name, count(*) AS row_count,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
           0::BIGINT AS broken_links
    FROM facts
    UNION ALL SELECT 'dim_branch', count(DISTINCT branch_id), NULL, NULL, NULL FROM raw_sales
    UNION ALL SELECT 'dim_dealer', count(DISTINCT dealer_id), NULL, NULL, NULL FROM raw_sales
    UNION ALL SELECT 'dim_model', count(DISTINCT model_id), NULL, NULL, NULL FROM raw_sales
    UNION ALL SELECT 'dim_date', count(DISTINCT date_id), NULL, NULL, NULL FROM raw_sales
)
SELECT unnest(['resumed', 'replayed']) AS moment, * FROM finished
UNION ALL
SELECT 'stopped', 'factsales', count(*), sum(revenue)::BIGINT, sum(units_sold)::BIGINT, 0
FROM earlier_facts
