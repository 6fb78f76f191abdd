WITH events AS (
    SELECT *, change_type = 'D' AS deleted
    FROM dealer_changes
    QUALIFY row_number() OVER (PARTITION BY dealer_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM events
    WINDOW w AS (PARTITION BY dealer_id ORDER BY changed_at)
    QUALIFY deleted OR coalesce(lag(deleted) OVER w, true)
         OR dealer_name IS DISTINCT FROM lag(dealer_name) OVER w
         OR tier IS DISTINCT FROM lag(tier) OVER w
),
versions AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY dealer_id ORDER BY changed_at) AS valid_to
    FROM turns
)
SELECT dealer_id, dealer_name, tier,
       row_number() OVER (ORDER BY dealer_id, changed_at) AS dim_dealer_key,
       changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions WHERE NOT deleted
