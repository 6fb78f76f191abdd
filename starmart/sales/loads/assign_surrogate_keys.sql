SELECT 'branch' AS dimension, branch_id AS natural_id,
       (SELECT coalesce(max(dim_branch_key), 0) FROM stored_branches)
           + row_number() OVER (ORDER BY branch_id) AS surrogate_key
FROM raw_sales ANTI JOIN stored_branches USING (branch_id)
WHERE branch_id IS NOT NULL GROUP BY branch_id
UNION ALL
SELECT 'dealer' AS dimension, dealer_id AS natural_id,
       (SELECT coalesce(max(dim_dealer_key), 0) FROM stored_dealers)
           + row_number() OVER (ORDER BY dealer_id) AS surrogate_key
FROM raw_sales ANTI JOIN stored_dealers USING (dealer_id)
WHERE dealer_id IS NOT NULL GROUP BY dealer_id
UNION ALL
SELECT 'model' AS dimension, model_id AS natural_id,
       (SELECT coalesce(max(dim_mod_key), 0) FROM stored_models)
           + row_number() OVER (ORDER BY model_id) AS surrogate_key
FROM raw_sales ANTI JOIN stored_models USING (model_id)
WHERE model_id IS NOT NULL GROUP BY model_id
UNION ALL
SELECT 'date' AS dimension, date_id AS natural_id,
       (SELECT coalesce(max(dim_date_key), 0) FROM stored_dates)
           + row_number() OVER (ORDER BY date_id) AS surrogate_key
FROM raw_sales ANTI JOIN stored_dates USING (date_id)
WHERE date_id IS NOT NULL GROUP BY date_id
