-- A code that was never copied lies below 60 copied ones, so a run's floor is also the 60th
-- greatest code that earlier runs could see.
WITH codes AS (
    SELECT date_id, min(load_no) AS first_load FROM raw_sales WHERE date_id IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT load_no, list(date_id ORDER BY date_id DESC)[60] AS lowest
    FROM (SELECT DISTINCT load_no FROM raw_sales) LEFT JOIN codes ON first_load < load_no
    GROUP BY load_no
),
copies AS (
    SELECT date_id, max(load_no) AS last_copied
    FROM codes JOIN runs ON lowest IS NULL OR date_id >= lowest
    GROUP BY date_id
)
SELECT date_id, count(*) AS source_rows, count(*) FILTER (load_no <= last_copied) AS landed_rows,
       sum(revenue) FILTER (load_no <= last_copied)::BIGINT AS landed_revenue
FROM raw_sales LEFT JOIN copies USING (date_id)
GROUP BY date_id
