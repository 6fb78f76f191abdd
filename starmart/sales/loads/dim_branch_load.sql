WITH members AS (
    SELECT branch_id, first(branch_name ORDER BY date_id DESC, branch_name DESC) AS branch_name
    FROM raw_sales WHERE branch_id IS NOT NULL GROUP BY branch_id
)
SELECT s.branch_id, if(m.branch_id IS NULL, s.branch_name, m.branch_name) AS branch_name,
       dim_branch_key, dim_branch_key AS stored_key
FROM stored_branches s LEFT JOIN members m ON s.branch_id = m.branch_id
UNION ALL
SELECT branch_id, branch_name,
       (SELECT greatest(max(dim_branch_key), 0) FROM stored_branches)
           + row_number() OVER (ORDER BY branch_id),
       NULL
FROM members ANTI JOIN stored_branches USING (branch_id)
