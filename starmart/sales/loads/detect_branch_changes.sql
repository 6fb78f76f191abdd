WITH branches AS (
    SELECT branch_id,
           first(branch_name ORDER BY date_id DESC, branch_name DESC) AS branch_name
    FROM raw_sales WHERE branch_id IS NOT NULL GROUP BY branch_id
),
stored AS (
    SELECT * FROM stored_branches
    QUALIFY dim_branch_key = min(dim_branch_key) OVER (PARTITION BY branch_id)
)
SELECT branch_id,
       CASE WHEN dim_branch_key IS NULL THEN 'insert'
            WHEN s.branch_name IS NOT DISTINCT FROM b.branch_name THEN 'unchanged'
            ELSE 'update' END AS change_type,
       dim_branch_key, s.branch_name AS old_name, b.branch_name AS new_name
FROM branches b LEFT JOIN stored s USING (branch_id)
