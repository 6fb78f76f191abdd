SELECT grouping(sale_year) = 0 AS by_year, grouping(product_name) = 0 AS by_product,
       grouping(region_id) = 0 AS by_region, sale_year, product_name, region_id,
       count(*) AS sale_rows,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       count(DISTINCT branch_id) AS branches, count(DISTINCT dealer_id) AS dealers
FROM raw_sales LEFT JOIN branch_regions USING (branch_id)
GROUP BY CUBE (sale_year, product_name, region_id) HAVING count(*) > 0
