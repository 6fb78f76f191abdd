-- Each step holds the changes that opened or closed a version up to that load.
WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY load_no) AS arrived,
           if(change_type = 'D', NULL, [dealer_name, tier]) AS state
    FROM dealer_changes
),
turns(step, arrived, dealer_id, changed_at, state) AS (
    SELECT 0::BIGINT, 0::BIGINT, dealer_id, '-infinity'::TIMESTAMP, NULL::VARCHAR[]
    FROM dealer_changes GROUP BY dealer_id
    UNION ALL
    SELECT * FROM (
        SELECT step + 1 AS step, arrived, dealer_id, changed_at, state FROM turns
        UNION ALL
        SELECT n.arrived, n.arrived, n.dealer_id, n.changed_at,
               first(n.state ORDER BY change_id DESC)
        FROM numbered n
        JOIN (SELECT step, dealer_id, max(changed_at) AS settled FROM turns GROUP BY ALL) t
            ON n.dealer_id = t.dealer_id AND n.arrived = t.step + 1 AND n.changed_at > t.settled
        GROUP BY n.arrived, n.dealer_id, n.changed_at
    )
    WHERE step <= (SELECT max(arrived) FROM numbered)
    QUALIFY arrived = 0
         OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY dealer_id ORDER BY changed_at)
),
versions AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY dealer_id ORDER BY changed_at) AS valid_to
    FROM turns WHERE step = (SELECT max(arrived) FROM numbered)
)
SELECT dealer_id, state[1] AS dealer_name, state[2] AS tier,
       row_number() OVER (ORDER BY arrived, dealer_id, changed_at) AS dim_dealer_key,
       changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions WHERE state IS NOT NULL
