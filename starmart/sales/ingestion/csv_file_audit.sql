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
),
files AS (
    SELECT file_id, count(*) AS line_count,
           count(*) FILTER (outcome = 'skipped') AS skipped,
           count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
           count(*) FILTER (outcome = 'bad_number') AS bad_number,
           count(*) FILTER (outcome = 'accepted') AS accepted,
           sum(try_cast(f[4] AS BIGINT)) FILTER (outcome = 'accepted')::BIGINT AS revenue,
           list(line_text ORDER BY line_no) AS texts
    FROM lines GROUP BY file_id
)
SELECT * EXCLUDE (texts), nullif(min(file_id) OVER (PARTITION BY texts), file_id) AS copy_of
FROM files
