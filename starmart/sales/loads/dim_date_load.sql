WITH members AS (
    SELECT date_id
    FROM raw_sales WHERE date_id IS NOT NULL GROUP BY date_id
)
SELECT s.date_id, dim_date_key, dim_date_key AS stored_key
FROM stored_dates s
UNION ALL
SELECT date_id,
       (SELECT greatest(max(dim_date_key), 0) FROM stored_dates)
           + row_number() OVER (ORDER BY date_id),
       NULL
FROM members ANTI JOIN stored_dates USING (date_id)
