WITH members AS (
    SELECT model_id
    FROM raw_sales WHERE model_id IS NOT NULL GROUP BY model_id
)
SELECT s.model_id, split_part(s.model_id, '-', 1) AS model_name,
       dim_mod_key, dim_mod_key AS stored_key
FROM stored_models s
UNION ALL
SELECT model_id, split_part(model_id, '-', 1),
       (SELECT greatest(max(dim_mod_key), 0) FROM stored_models)
           + row_number() OVER (ORDER BY model_id),
       NULL
FROM members ANTI JOIN stored_models USING (model_id)
