WITH typed AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(revenue, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS revenue,
        try_cast(regexp_extract(units_sold, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS units_sold,
        try_cast(regexp_extract(sale_day, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS sale_day,
        try_cast(regexp_extract(sale_month, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS sale_month,
        try_cast(regexp_extract(sale_year, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS sale_year
    )
    FROM untyped_sales
),
judged AS (
    SELECT t.*, nullif(concat_ws(',',
        if(t.revenue IS NULL AND trim(u.revenue, ' ') != '', 'revenue', NULL),
        if(t.units_sold IS NULL AND trim(u.units_sold, ' ') != '', 'units_sold', NULL),
        if(t.sale_day IS NULL AND trim(u.sale_day, ' ') != '', 'sale_day', NULL),
        if(t.sale_month IS NULL AND trim(u.sale_month, ' ') != '', 'sale_month', NULL),
        if(t.sale_year IS NULL AND trim(u.sale_year, ' ') != '', 'sale_year', NULL)
    ), '') AS bad_columns
    FROM typed t JOIN untyped_sales u USING (row_id)
)
SELECT row_id, branch_id, dealer_id, model_id, revenue, units_sold, date_id, sale_day, sale_month,
       sale_year, branch_name, dealer_name, product_name,
       bad_columns IS NULL AS accepted, bad_columns
FROM judged
