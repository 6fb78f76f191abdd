WITH wide AS (
    SELECT *, split_part(model_id, '-', 1) AS model_name
    FROM stored_facts
    LEFT JOIN stored_branches USING (dim_branch_key)
    LEFT JOIN stored_dealers USING (dim_dealer_key)
    LEFT JOIN stored_models USING (dim_mod_key)
    LEFT JOIN stored_dates USING (dim_date_key)
),
totals AS (
    SELECT (3 - grouping(dealer_id) - grouping(branch_id) - grouping(model_name))::INTEGER AS depth,
           dealer_id, branch_id, model_name, count(*) AS fact_rows,
           coalesce(sum(revenue), 0)::BIGINT AS revenue,
           coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM wide GROUP BY ROLLUP (dealer_id, branch_id, model_name) HAVING count(*) > 0
)
SELECT *, if(depth = 0, NULL, revenue / nullif(sum(revenue) OVER siblings, 0)) AS parent_share
FROM totals
WINDOW siblings AS (
    PARTITION BY depth, if(depth > 1, dealer_id, NULL), if(depth > 2, branch_id, NULL)
)
