SELECT *, split_part(model_id, '-', 1) AS model_name, revenue / nullif(units_sold, 0) AS revperunit
FROM raw_sales
