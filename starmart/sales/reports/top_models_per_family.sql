WITH models AS (
    SELECT split_part(model_id, '-', 1) AS model_name, model_id,
           coalesce(sum(revenue), 0)::BIGINT AS revenue,
           coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM stored_facts JOIN stored_models USING (dim_mod_key)
    WHERE model_id IS NOT NULL GROUP BY ALL
)
SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY revenue DESC, model_id)::INTEGER
           AS model_rank,
       model_id, revenue, units_sold,
       revenue / nullif(sum(revenue) OVER (PARTITION BY model_name), 0) AS family_share
FROM models QUALIFY model_rank <= 3
