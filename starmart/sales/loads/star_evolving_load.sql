WITH sales AS (
    SELECT *, 2 * load_no::BIGINT AS batch FROM raw_sales
    UNION ALL BY NAME
    SELECT *, (SELECT 2 * coalesce(max(load_no), 0)::BIGINT - 1 FROM raw_sales) AS batch
    FROM revised_sales
),
facts AS (
    SELECT branch_id, dealer_id, model_id, date_id, revision_id, sales_channel, extras, remark,
           sum(revenue)::DECIMAL(22, 2) AS revenue, sum(units_sold)::BIGINT AS units_sold,
           (sum(count(*)) OVER fact)::BIGINT AS raw_rows
    FROM sales
    GROUP BY branch_id, dealer_id, model_id, date_id,
             batch, revision_id, sales_channel, extras, remark
    WINDOW fact AS (PARTITION BY branch_id, dealer_id, model_id, date_id)
    QUALIFY row_number() OVER (fact ORDER BY batch DESC, revision_id DESC) = 1
),
dealers AS (
    SELECT dealer_id,
           first(dealer_name ORDER BY batch DESC, date_id DESC, dealer_name DESC) AS dealer_name
    FROM sales GROUP BY dealer_id
)
SELECT branch_id, dealer_id, model_id, date_id, dealer_name, revenue, units_sold,
       revision_id, sales_channel, extras, remark, raw_rows
FROM facts LEFT JOIN dealers USING (dealer_id)
