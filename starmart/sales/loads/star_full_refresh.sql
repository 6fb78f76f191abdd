SELECT 'factsales' AS table_name, (SELECT count(*) FROM stored_facts) AS rows_before,
       count(DISTINCT [branch_id, dealer_id, model_id, date_id]) AS rows_after,
       NULL::BIGINT AS ids_dropped, NULL::BIGINT AS first_key, sum(revenue)::BIGINT AS revenue
FROM raw_sales
UNION ALL
SELECT 'dim_branch', (SELECT count(*) FROM stored_branches), count(DISTINCT branch_id),
       (SELECT count(DISTINCT branch_id)
        FROM stored_branches ANTI JOIN raw_sales USING (branch_id)),
       if(count(branch_id) > 0, 1, NULL), NULL
FROM raw_sales
UNION ALL
SELECT 'dim_dealer', (SELECT count(*) FROM stored_dealers), count(DISTINCT dealer_id),
       (SELECT count(DISTINCT dealer_id) FROM stored_dealers ANTI JOIN raw_sales USING (dealer_id)),
       if(count(dealer_id) > 0, 1, NULL), NULL
FROM raw_sales
UNION ALL
SELECT 'dim_model', (SELECT count(*) FROM stored_models), count(DISTINCT model_id),
       (SELECT count(DISTINCT model_id) FROM stored_models ANTI JOIN raw_sales USING (model_id)),
       if(count(model_id) > 0, 1, NULL), NULL
FROM raw_sales
UNION ALL
SELECT 'dim_date', (SELECT count(*) FROM stored_dates), count(DISTINCT date_id),
       (SELECT count(DISTINCT date_id) FROM stored_dates ANTI JOIN raw_sales USING (date_id)),
       if(count(date_id) > 0, 1, NULL), NULL
FROM raw_sales
