WITH priced AS (
    SELECT branch_id, dealer_id, model_id, date_id, sale_year, revenue, units_sold,
           revenue / units_sold AS revperunit,
           median(revenue / units_sold) OVER w AS median_price
    FROM raw_sales
    WHERE model_id IS NOT NULL AND sale_year IS NOT NULL AND revenue > 0 AND units_sold > 0
    WINDOW w AS (PARTITION BY model_id, sale_year)
    QUALIFY count(*) OVER w >= 5
)
SELECT *, if(revperunit > median_price, 'high', 'low') AS direction
FROM priced
WHERE revperunit > 3 * median_price OR revperunit < median_price / 3
