WITH sales AS (
    SELECT *, CASE WHEN sale_year BETWEEN 1900 AND 2099
                   THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM raw_sales
),
events AS (
    SELECT * FROM dealer_changes
    QUALIFY row_number() OVER (PARTITION BY dealer_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT branch_id, s.dealer_id, model_id, date_id, revenue, units_sold, sale_date,
       sale_date IS NOT NULL AND coalesce(change_type != 'D', false) AS has_version,
       if(has_version, e.dealer_name, NULL) AS dealer_name_then,
       if(has_version, tier, NULL) AS tier_then
FROM sales s
ASOF LEFT JOIN events e ON s.dealer_id = e.dealer_id AND s.sale_date::TIMESTAMP >= e.changed_at
