WITH revisions AS (
    SELECT * FROM revised_sales
    QUALIFY revision_id = max(revision_id)
        OVER (PARTITION BY branch_id, dealer_id, model_id, date_id)
)
SELECT * EXCLUDE (load_no, received_at) REPLACE (revenue::DECIMAL(22, 2) AS revenue)
FROM raw_sales s ANTI JOIN revisions r
    ON s.branch_id IS NOT DISTINCT FROM r.branch_id
    AND s.dealer_id IS NOT DISTINCT FROM r.dealer_id
    AND s.model_id IS NOT DISTINCT FROM r.model_id
    AND s.date_id IS NOT DISTINCT FROM r.date_id
UNION ALL BY NAME
SELECT * FROM revisions
