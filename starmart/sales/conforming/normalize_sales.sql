WITH sales AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM raw_sales),
cells AS (
    SELECT n, name,
           nullif(nfc_normalize(trim(regexp_replace(given, '[ \t\r\n\x{a0}]+', ' ', 'g'), ' ')), '')
               AS tidy
    FROM (UNPIVOT sales ON COLUMNS('.*_id$|.*_name$') INTO NAME name VALUE given)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY name, tidy) AS uses FROM cells),
chosen AS (
    SELECT n, name,
           first(tidy) OVER (PARTITION BY name, lower(tidy) ORDER BY uses DESC, tidy) AS usual
    FROM counted
),
unified AS (
    PIVOT chosen
    ON name IN ('branch_id', 'dealer_id', 'model_id', 'date_id',
                'branch_name', 'dealer_name', 'product_name')
    USING first(usual) GROUP BY n
),
filled AS (
    SELECT n, branch_id, dealer_id, model_id, date_id,
           coalesce(branch_name, (max({'on': date_id, 'name': branch_name})
               FILTER (branch_id || date_id || branch_name IS NOT NULL)
               OVER (PARTITION BY branch_id ORDER BY date_id NULLS FIRST)).name) AS branch_name,
           coalesce(dealer_name, (max({'on': date_id, 'name': dealer_name})
               FILTER (dealer_id || date_id || dealer_name IS NOT NULL)
               OVER (PARTITION BY dealer_id ORDER BY date_id NULLS FIRST)).name) AS dealer_name,
           coalesce(product_name, (max({'on': date_id, 'name': product_name})
               FILTER (model_id || date_id || product_name IS NOT NULL)
               OVER (PARTITION BY model_id ORDER BY date_id NULLS FIRST)).name) AS product_name
    FROM unified
)
SELECT f.branch_id, f.dealer_id, f.model_id, revenue, units_sold, f.date_id, sale_day, sale_month,
       sale_year, f.branch_name, f.dealer_name, f.product_name, load_no, received_at,
       (f.branch_id IS DISTINCT FROM s.branch_id)::INTEGER
       + (f.dealer_id IS DISTINCT FROM s.dealer_id)::INTEGER
       + (f.model_id IS DISTINCT FROM s.model_id)::INTEGER
       + (f.date_id IS DISTINCT FROM s.date_id)::INTEGER
       + (f.branch_name IS DISTINCT FROM s.branch_name)::INTEGER
       + (f.dealer_name IS DISTINCT FROM s.dealer_name)::INTEGER
       + (f.product_name IS DISTINCT FROM s.product_name)::INTEGER AS changed_fields
FROM sales s LEFT JOIN filled f USING (n)
