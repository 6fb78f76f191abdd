WITH branches AS (
    SELECT branch_id, dim_branch_key FROM stored_branches
    UNION ALL
    SELECT branch_id,
           greatest((SELECT max(dim_branch_key) FROM stored_branches),
                    (SELECT max(dim_branch_key) FROM stored_facts), 0)
               + row_number() OVER (ORDER BY branch_id)
    FROM raw_sales ANTI JOIN stored_branches USING (branch_id)
    WHERE branch_id IS NOT NULL GROUP BY branch_id
),
dealers AS (
    SELECT dealer_id, dim_dealer_key FROM stored_dealers
    UNION ALL
    SELECT dealer_id,
           greatest((SELECT max(dim_dealer_key) FROM stored_dealers),
                    (SELECT max(dim_dealer_key) FROM stored_facts), 0)
               + row_number() OVER (ORDER BY dealer_id)
    FROM raw_sales ANTI JOIN stored_dealers USING (dealer_id)
    WHERE dealer_id IS NOT NULL GROUP BY dealer_id
),
models AS (
    SELECT model_id, dim_mod_key FROM stored_models
    UNION ALL
    SELECT model_id,
           greatest((SELECT max(dim_mod_key) FROM stored_models),
                    (SELECT max(dim_mod_key) FROM stored_facts), 0)
               + row_number() OVER (ORDER BY model_id)
    FROM raw_sales ANTI JOIN stored_models USING (model_id)
    WHERE model_id IS NOT NULL GROUP BY model_id
),
dates AS (
    SELECT date_id, dim_date_key FROM stored_dates
    UNION ALL
    SELECT date_id,
           greatest((SELECT max(dim_date_key) FROM stored_dates),
                    (SELECT max(dim_date_key) FROM stored_facts), 0)
               + row_number() OVER (ORDER BY date_id)
    FROM raw_sales ANTI JOIN stored_dates USING (date_id)
    WHERE date_id IS NOT NULL GROUP BY date_id
),
batch AS (
    SELECT sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
           dim_branch_key, dim_dealer_key, dim_mod_key, dim_date_key
    FROM raw_sales
    LEFT JOIN (SELECT branch_id, min(dim_branch_key) AS dim_branch_key FROM branches GROUP BY ALL)
        USING (branch_id)
    LEFT JOIN (SELECT dealer_id, min(dim_dealer_key) AS dim_dealer_key FROM dealers GROUP BY ALL)
        USING (dealer_id)
    LEFT JOIN (SELECT model_id, min(dim_mod_key) AS dim_mod_key FROM models GROUP BY ALL)
        USING (model_id)
    LEFT JOIN (SELECT date_id, min(dim_date_key) AS dim_date_key FROM dates GROUP BY ALL)
        USING (date_id)
    GROUP BY ALL
),
facts AS (
    SELECT * FROM batch
    UNION ALL BY NAME
    SELECT * FROM stored_facts s ANTI JOIN batch b
        ON s.dim_branch_key IS NOT DISTINCT FROM b.dim_branch_key
        AND s.dim_dealer_key IS NOT DISTINCT FROM b.dim_dealer_key
        AND s.dim_mod_key IS NOT DISTINCT FROM b.dim_mod_key
        AND s.dim_date_key IS NOT DISTINCT FROM b.dim_date_key
)
SELECT revenue, units_sold, revenue / nullif(units_sold, 0) AS revperunit,
       dim_branch_key, dim_dealer_key, dim_mod_key, dim_date_key,
       branch_id, dealer_id, model_id, date_id
FROM facts
LEFT JOIN branches USING (dim_branch_key)
LEFT JOIN dealers USING (dim_dealer_key)
LEFT JOIN models USING (dim_mod_key)
LEFT JOIN dates USING (dim_date_key)
