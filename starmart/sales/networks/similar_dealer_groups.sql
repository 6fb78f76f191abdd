-- levenshtein() counts bytes, so it only narrows the pairs down; one code point has four at most.
WITH RECURSIVE named AS (
    SELECT dealer_id, translate(first(dealer_name ORDER BY dim_dealer_key),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM stored_dealers WHERE dealer_id IS NOT NULL GROUP BY dealer_id
),
near AS MATERIALIZED (
    SELECT a.dealer_id AS dealer_id_a, b.dealer_id AS dealer_id_b, a.name AS x, b.name AS y
    FROM named a JOIN named b ON a.dealer_id != b.dealer_id
    WHERE a.name != '' AND b.name != ''
      AND CASE WHEN abs(length(a.name) - length(b.name)) <= 1
               THEN levenshtein(a.name, b.name) <= 4 END
),
links AS (
    SELECT dealer_id_a, dealer_id_b FROM near
    WHERE len([
        i FOR i IN range(length(x) + 1)
        IF left(x, i) = left(y, i) AND (substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2))
                                        OR substr(x, i + 1) = substr(y, i + 2))
    ]) > 0
),
reached(dealer_id, other) AS (
    SELECT dealer_id_a, dealer_id_a FROM links
    UNION
    SELECT dealer_id, dealer_id_b FROM reached JOIN links ON other = dealer_id_a
)
SELECT dealer_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reached GROUP BY dealer_id
