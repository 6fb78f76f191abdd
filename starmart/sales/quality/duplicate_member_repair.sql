WITH branches AS (
    SELECT dim_branch_key, min(dim_branch_key) OVER (PARTITION BY branch_id) AS survivor
    FROM stored_branches WHERE branch_id IS NOT NULL
),
dealers AS (
    SELECT dim_dealer_key, min(dim_dealer_key) OVER (PARTITION BY dealer_id) AS survivor
    FROM stored_dealers WHERE dealer_id IS NOT NULL
),
models AS (
    SELECT dim_mod_key, min(dim_mod_key) OVER (PARTITION BY model_id) AS survivor
    FROM stored_models WHERE model_id IS NOT NULL
),
dates AS (
    SELECT dim_date_key, min(dim_date_key) OVER (PARTITION BY date_id) AS survivor
    FROM stored_dates WHERE date_id IS NOT NULL
)
SELECT branches.survivor AS dim_branch_key,
       dealers.survivor AS dim_dealer_key,
       models.survivor AS dim_mod_key,
       dates.survivor AS dim_date_key,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       sum(revenue) / nullif(sum(units_sold), 0) AS revperunit, count(*) AS merged_rows
FROM stored_facts
LEFT JOIN branches USING (dim_branch_key)
LEFT JOIN dealers USING (dim_dealer_key)
LEFT JOIN models USING (dim_mod_key)
LEFT JOIN dates USING (dim_date_key)
GROUP BY 1, 2, 3, 4
