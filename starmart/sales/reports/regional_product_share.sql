WITH cells AS (
    SELECT sale_year, region_id, product_name, sum(units_sold)::BIGINT AS units_sold
    FROM raw_sales LEFT JOIN branch_regions USING (branch_id)
    WHERE units_sold > 0 AND sale_year IS NOT NULL GROUP BY ALL
)
SELECT *, units_sold / sum(units_sold) OVER (PARTITION BY sale_year, region_id) AS regional_share,
       sum(units_sold) OVER (PARTITION BY sale_year, product_name)
           / sum(units_sold) OVER (PARTITION BY sale_year) AS overall_share,
       regional_share / overall_share AS share_index
FROM cells
