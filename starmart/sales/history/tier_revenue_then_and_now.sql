WITH sales AS (
    SELECT *, CASE WHEN sale_year BETWEEN 1900 AND 2099
                   THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM raw_sales
),
events AS (
    SELECT * FROM dealer_changes
    QUALIFY row_number() OVER (PARTITION BY dealer_id, changed_at ORDER BY change_id DESC) = 1
),
last_changes AS (
    SELECT * FROM dealer_changes
    QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT sale_year, if(e.change_type != 'D', e.tier, NULL) AS tier_then,
       if(l.change_type != 'D', l.tier, NULL) AS tier_now,
       count(*) AS sale_rows, count(DISTINCT s.dealer_id) AS dealers,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM sales s
ASOF LEFT JOIN events e ON s.dealer_id = e.dealer_id AND s.sale_date::TIMESTAMP >= e.changed_at
LEFT JOIN last_changes l ON s.dealer_id = l.dealer_id
WHERE sale_date IS NOT NULL
GROUP BY ALL
