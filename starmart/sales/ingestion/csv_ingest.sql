WITH split AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){12}') AS well_formed,
           [nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),', 1)
           ] AS f
    FROM extract_lines
),
lines AS (
    SELECT *, CASE
        WHEN line_no = 1 OR trim(line_text, ' ') = '' THEN 'skipped'
        WHEN NOT well_formed THEN 'bad_shape'
        WHEN len([n FOR n IN [f[4], f[5], f[7], f[8], f[9]]
                  IF NOT regexp_full_match(n, '[+-]?[0-9]+')]) > 0
          OR len([n FOR n IN f[4:5] IF n IS NOT NULL AND try_cast(n AS BIGINT) IS NULL]) > 0
          OR len([n FOR n IN f[7:9] IF n IS NOT NULL AND try_cast(n AS INTEGER) IS NULL]) > 0
        THEN 'bad_number'
        ELSE 'accepted' END AS outcome
    FROM split
)
SELECT f[1] AS branch_id, f[2] AS dealer_id, f[3] AS model_id, f[4]::BIGINT AS revenue,
       f[5]::BIGINT AS units_sold, f[6] AS date_id, f[7]::INTEGER AS sale_day,
       f[8]::INTEGER AS sale_month, f[9]::INTEGER AS sale_year, f[10] AS branch_name,
       f[11] AS dealer_name, f[12] AS product_name
FROM lines WHERE outcome = 'accepted'
