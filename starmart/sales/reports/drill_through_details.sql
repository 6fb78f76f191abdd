WITH wide AS (
    SELECT *, split_part(model_id, '-', 1) AS model_name
    FROM stored_facts
    LEFT JOIN stored_branches USING (dim_branch_key)
    LEFT JOIN stored_dealers USING (dim_dealer_key)
    LEFT JOIN stored_models USING (dim_mod_key)
    LEFT JOIN stored_dates USING (dim_date_key)
),
chosen AS (
    SELECT model_name, dealer_id, coalesce(sum(revenue), 0)::BIGINT AS cell_revenue
    FROM wide WHERE model_name IS NOT NULL AND dealer_id IS NOT NULL
    GROUP BY model_name, dealer_id
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY cell_revenue DESC, dealer_id) = 1
)
SELECT model_name, dealer_id, cell_revenue, dealer_name, branch_id, branch_name, model_id, date_id,
       revenue, units_sold
FROM wide JOIN chosen USING (model_name, dealer_id)
