WITH reached AS (
    SELECT load_no, max(max(date_id)) OVER (ORDER BY load_no) AS new_mark
    FROM raw_sales GROUP BY load_no
),
marks AS (SELECT *, lag(new_mark) OVER (ORDER BY load_no) AS last_mark FROM reached),
judged AS (
    SELECT *, date_id IS NOT NULL AND (last_mark IS NULL OR date_id > last_mark) AS copied
    FROM raw_sales JOIN marks USING (load_no)
)
SELECT load_no, last_mark, new_mark, count(*) FILTER (copied) AS copied_rows,
       sum(revenue) FILTER (copied)::BIGINT AS copied_revenue,
       count(*) FILTER (NOT copied) AS missed_rows
FROM judged GROUP BY ALL
