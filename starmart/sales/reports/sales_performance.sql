WITH wide AS (
    SELECT *, split_part(model_id, '-', 1) AS model_name
    FROM stored_facts
    LEFT JOIN stored_branches USING (dim_branch_key)
    LEFT JOIN stored_dealers USING (dim_dealer_key)
    LEFT JOIN stored_models USING (dim_mod_key)
    LEFT JOIN stored_dates USING (dim_date_key)
),
cells AS (
    SELECT dealer_id, model_name, count(*) AS fact_rows,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM wide GROUP BY ALL
)
SELECT *, revenue / nullif(units_sold, 0) AS revenue_per_unit,
       revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM cells
