WITH seen(load_no, dimension, id, date_id, label) AS (
    SELECT load_no, 'branch', branch_id, date_id, branch_name FROM raw_sales
    UNION ALL SELECT load_no, 'dealer', dealer_id, date_id, dealer_name FROM raw_sales
    UNION ALL SELECT load_no, 'model', model_id, NULL, NULL FROM raw_sales
    UNION ALL SELECT load_no, 'date', date_id, NULL, NULL FROM raw_sales
),
members AS (
    SELECT load_no, dimension, id, first(label ORDER BY date_id DESC, label DESC) AS label
    FROM seen GROUP BY ALL
),
judged AS (
    SELECT *, row_number() OVER w = 1 AS is_new, label IS DISTINCT FROM lag(label) OVER w AS differs
    FROM members WINDOW w AS (PARTITION BY dimension, id ORDER BY load_no)
),
counted AS (
    SELECT load_no, dimension, count(id) FILTER (is_new) AS inserted,
           count(id) FILTER (NOT is_new AND differs) AS updated,
           count(id) FILTER (NOT is_new AND NOT differs) AS unchanged
    FROM judged GROUP BY ALL
)
SELECT *, sum(inserted) OVER (PARTITION BY dimension ORDER BY load_no)::BIGINT AS members_after
FROM counted
