WITH cells AS (
    SELECT 'dim_branch' AS table_name,
           unnest(['dim_branch_key', 'branch_id', 'branch_name']) AS name,
           unnest([dim_branch_key::VARCHAR, branch_id, branch_name]) AS cell
    FROM stored_branches
    UNION ALL
    SELECT 'dim_dealer', unnest(['dim_dealer_key', 'dealer_id', 'dealer_name']),
           unnest([dim_dealer_key::VARCHAR, dealer_id, dealer_name])
    FROM stored_dealers
    UNION ALL
    SELECT 'dim_model', unnest(['dim_mod_key', 'model_id']),
           unnest([dim_mod_key::VARCHAR, model_id])
    FROM stored_models
    UNION ALL
    SELECT 'dim_date', unnest(['dim_date_key', 'date_id']), unnest([dim_date_key::VARCHAR, date_id])
    FROM stored_dates
    UNION ALL
    SELECT 'factsales',
           unnest(['revenue', 'units_sold', 'dim_branch_key', 'dim_dealer_key', 'dim_mod_key',
                   'dim_date_key']),
           unnest([revenue, units_sold, dim_branch_key, dim_dealer_key, dim_mod_key,
                   dim_date_key])::VARCHAR
    FROM stored_facts
),
layouts(table_name, names) AS (
    VALUES ('dim_branch', ['dim_branch_key', 'branch_id', 'branch_name']),
           ('dim_dealer', ['dim_dealer_key', 'dealer_id', 'dealer_name']),
           ('dim_model', ['dim_mod_key', 'model_id']),
           ('dim_date', ['dim_date_key', 'date_id']),
           ('factsales', ['revenue', 'units_sold', 'dim_branch_key', 'dim_dealer_key',
                          'dim_mod_key', 'dim_date_key'])
),
listed AS (
    SELECT table_name, unnest(names) AS name, generate_subscripts(names, 1) AS ordinal FROM layouts
)
SELECT 'curated' AS layer, table_name, name AS column_name, ordinal::INTEGER AS ordinal,
       if(regexp_matches(name, '_(id|name)$'), 'string', 'bigint') AS data_type,
       count(cells.name) AS row_count, count(cell) AS filled_count
FROM listed LEFT JOIN cells USING (table_name, name)
GROUP BY ALL
