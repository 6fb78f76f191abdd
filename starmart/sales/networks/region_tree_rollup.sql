WITH RECURSIVE lineage(region_id, above) AS (
    SELECT region_id, region_id FROM sales_regions
    UNION
    SELECT l.region_id, p.region_id
    FROM lineage l
    JOIN sales_regions r ON r.region_id = l.above
    JOIN sales_regions p ON p.region_id = r.parent_id
),
placed AS (SELECT * FROM raw_sales JOIN branch_regions USING (branch_id))
SELECT r.region_id, r.region_name,
       (SELECT count(*) - 1 FROM lineage a WHERE a.region_id = r.region_id)::INTEGER
           AS ancestor_count,
       coalesce(sum(if(s.region_id = r.region_id, revenue, 0)), 0)::BIGINT AS own_revenue,
       count(s.region_id) AS total_rows, coalesce(sum(revenue), 0)::BIGINT AS total_revenue,
       coalesce(sum(units_sold), 0)::BIGINT AS total_units
FROM sales_regions r
JOIN lineage l ON l.above = r.region_id
LEFT JOIN placed s ON s.region_id = l.region_id
GROUP BY r.region_id, r.region_name
