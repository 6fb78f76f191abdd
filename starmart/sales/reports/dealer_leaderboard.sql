WITH ranked AS (
    SELECT sale_year, dealer_id, coalesce(sum(revenue), 0)::BIGINT AS revenue,
           rank() OVER (PARTITION BY sale_year ORDER BY coalesce(sum(revenue), 0) DESC)
               AS revenue_rank
    FROM raw_sales WHERE sale_year IS NOT NULL AND dealer_id IS NOT NULL
    GROUP BY sale_year, dealer_id
)
SELECT r.*, p.revenue_rank AS previous_rank, p.revenue_rank - r.revenue_rank AS places_gained
FROM ranked r
LEFT JOIN ranked p ON p.dealer_id = r.dealer_id AND p.sale_year = r.sale_year::BIGINT - 1
