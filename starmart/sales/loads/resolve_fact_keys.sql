SELECT branch_id, dealer_id, model_id, date_id, revenue, units_sold,
       revenue / nullif(units_sold, 0) AS revperunit,
       (SELECT min(dim_branch_key) FROM stored_branches d WHERE d.branch_id = s.branch_id)
           AS dim_branch_key,
       (SELECT min(dim_dealer_key) FROM stored_dealers d WHERE d.dealer_id = s.dealer_id)
           AS dim_dealer_key,
       (SELECT min(dim_mod_key) FROM stored_models d WHERE d.model_id = s.model_id)
           AS dim_mod_key,
       (SELECT min(dim_date_key) FROM stored_dates d WHERE d.date_id = s.date_id)
           AS dim_date_key
FROM raw_sales s
