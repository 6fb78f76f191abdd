WITH members AS (
    SELECT dealer_id, first(dealer_name ORDER BY date_id DESC, dealer_name DESC) AS dealer_name
    FROM raw_sales WHERE dealer_id IS NOT NULL GROUP BY dealer_id
)
SELECT s.dealer_id, if(m.dealer_id IS NULL, s.dealer_name, m.dealer_name) AS dealer_name,
       dim_dealer_key, dim_dealer_key AS stored_key
FROM stored_dealers s LEFT JOIN members m ON s.dealer_id = m.dealer_id
UNION ALL
SELECT dealer_id, dealer_name,
       (SELECT greatest(max(dim_dealer_key), 0) FROM stored_dealers)
           + row_number() OVER (ORDER BY dealer_id),
       NULL
FROM members ANTI JOIN stored_dealers USING (dealer_id)
