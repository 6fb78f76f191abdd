-- The walk goes backwards from every ID without a link, so it never enters a loop.
WITH RECURSIVE last_changes AS (
    SELECT * FROM dealer_changes
    QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY changed_at DESC, change_id DESC) = 1
),
links AS (
    SELECT dealer_id, successor_id FROM last_changes
    WHERE change_type = 'D' AND successor_id IS NOT NULL
),
ids AS (SELECT dealer_id FROM last_changes UNION SELECT successor_id FROM links),
walks(dealer_id, survivor_id, hops) AS (
    SELECT dealer_id, dealer_id, 0 FROM ids ANTI JOIN links USING (dealer_id)
    UNION ALL
    SELECT l.dealer_id, survivor_id, hops + 1
    FROM walks w JOIN links l ON l.successor_id = w.dealer_id
),
sold AS (SELECT dealer_id, sum(revenue) AS revenue FROM raw_sales GROUP BY dealer_id)
SELECT dealer_id, survivor_id, hops, coalesce(revenue, 0)::BIGINT AS own_revenue,
       if(survivor_id IS NULL, NULL, sum(own_revenue) OVER (PARTITION BY survivor_id))::BIGINT
           AS group_revenue
FROM last_changes LEFT JOIN walks USING (dealer_id) LEFT JOIN sold USING (dealer_id)
