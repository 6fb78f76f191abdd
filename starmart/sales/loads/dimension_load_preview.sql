WITH seen(dimension, id, date_id, label) AS (
    SELECT 'branch', branch_id, date_id, branch_name FROM raw_sales
    UNION ALL SELECT 'dealer', dealer_id, date_id, dealer_name FROM raw_sales
    UNION ALL SELECT 'model', model_id, NULL, NULL FROM raw_sales
    UNION ALL SELECT 'date', date_id, NULL, NULL FROM raw_sales
),
held(dimension, id, member_key, label) AS (
    SELECT 'branch', branch_id, dim_branch_key, branch_name FROM stored_branches
    UNION ALL SELECT 'dealer', dealer_id, dim_dealer_key, dealer_name FROM stored_dealers
    UNION ALL SELECT 'model', model_id, dim_mod_key, NULL FROM stored_models
    UNION ALL SELECT 'date', date_id, dim_date_key, NULL FROM stored_dates
),
incoming AS (
    SELECT dimension, id, first(label ORDER BY date_id DESC, label DESC) AS label
    FROM seen WHERE id IS NOT NULL GROUP BY ALL
),
known AS (SELECT dimension, id, first(label ORDER BY member_key) AS label FROM held GROUP BY ALL)
SELECT d.dimension, count(i.id) AS batch_members, count(k.id) AS known_members,
       count(k.id) FILTER (i.label IS DISTINCT FROM k.label) AS renamed_members,
       batch_members - known_members AS new_members,
       (SELECT greatest(max(member_key), 0) + 1 FROM held WHERE dimension = d.dimension) AS next_key
FROM (SELECT unnest(['branch', 'dealer', 'model', 'date']) AS dimension) d
LEFT JOIN incoming i ON i.dimension = d.dimension
LEFT JOIN known k ON k.dimension = i.dimension AND k.id = i.id
GROUP BY d.dimension
