WITH texts AS (
    SELECT *,
           [branch_id, dealer_id, model_id, date_id, branch_name, dealer_name, product_name]
               AS dirty,
           [nullif(trim(value, E' \t\r\n'), '') FOR value IN dirty] AS clean
    FROM raw_sales
)
SELECT * EXCLUDE (dirty, clean) REPLACE (
           clean[1] AS branch_id, clean[2] AS dealer_id, clean[3] AS model_id, clean[4] AS date_id,
           clean[5] AS branch_name, clean[6] AS dealer_name, clean[7] AS product_name
       ),
       len([i FOR i IN range(1, 8) IF clean[i] IS DISTINCT FROM dirty[i]])::INTEGER
           AS changed_fields
FROM texts
