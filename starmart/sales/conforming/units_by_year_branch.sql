SELECT sale_year, branch_name, sum(units_sold)::BIGINT AS total_units_sold
FROM raw_sales
GROUP BY ALL
ORDER BY sale_year NULLS FIRST, total_units_sold DESC NULLS LAST, branch_name NULLS FIRST
