WITH RECURSIVE named AS (
    SELECT branch_id, sum(revenue) AS revenue,
           nullif(translate(branch_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ' || chr(9) || chr(160),
                            'abcdefghijklmnopqrstuvwxyz'), '') AS name
    FROM raw_sales WHERE trim(branch_id, ' ') != '' GROUP BY ALL
),
reached(branch_id, other) AS (
    SELECT branch_id, branch_id FROM named
    UNION
    SELECT r.branch_id, b.branch_id
    FROM reached r JOIN named a ON a.branch_id = r.other JOIN named b ON b.name = a.name
),
clusters AS (SELECT branch_id, min(other) AS cluster_id FROM reached GROUP BY branch_id),
totals AS (
    SELECT cluster_id, count(DISTINCT branch_id) AS cluster_size,
           coalesce(sum(revenue), 0)::BIGINT AS cluster_revenue
    FROM clusters JOIN named USING (branch_id) GROUP BY cluster_id
)
SELECT * FROM clusters JOIN totals USING (cluster_id)
