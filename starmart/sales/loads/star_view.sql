SELECT branch_id, dealer_id, model_id, date_id, branch_name, dealer_name,
       split_part(model_id, '-', 1) AS model_name, revenue, units_sold,
       revenue / nullif(units_sold, 0) AS revperunit
FROM stored_facts
LEFT JOIN stored_branches USING (dim_branch_key)
LEFT JOIN stored_dealers USING (dim_dealer_key)
LEFT JOIN stored_models USING (dim_mod_key)
LEFT JOIN stored_dates USING (dim_date_key)
