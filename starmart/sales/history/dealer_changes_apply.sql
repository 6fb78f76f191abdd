WITH last_changes AS (
    SELECT * FROM dealer_changes
    QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT dealer_id, dealer_name, tier, changed_at, change_id
FROM last_changes WHERE change_type != 'D'
