"""Valid edge-case variants of the input tables. All added rows are synthetic test data."""

from pathlib import Path

from starmart.sales.data import SCHEMAS
from tests.support import connect_duckdb

TABLES = [*SCHEMAS, "untyped_sales", "revised_sales"]

EDGE_CASE_QUERIES = {
    # Three non-consecutive load numbers, one sale duplicated into a third of the rows, all-null
    # rows, pre-epoch timestamps, and a timestamp in the DST gap of the test session's time zone.
    "raw_sales": """
        SELECT * REPLACE ([-1, 3, 3, 3, 40][load_no] AS load_no) FROM raw_sales
        UNION ALL BY NAME
        SELECT * EXCLUDE (n) REPLACE ([-1, 3, 40][1 + n % 3] AS load_no)
        FROM (SELECT *, unnest(range(1200)) AS n FROM (FROM raw_sales WHERE revenue > 0 LIMIT 1))
        UNION ALL BY NAME
        SELECT unnest([-1, 3, 3, 40]) AS load_no,
               unnest(['1969-12-31 23:59:59', '1970-01-01 00:00:00', '1970-01-01 00:00:00',
                       '2023-09-03 00:30:00'])::TIMESTAMP AS received_at
        UNION ALL BY NAME
        SELECT id AS branch_id, id AS dealer_id, id AS model_id, id AS branch_name,
               id AS product_name, 'DT0' || id AS date_id, 5000000000 AS revenue, 3 AS units_sold,
               29 AS sale_day, 2 AS sale_month, 2096 AS sale_year, 3 AS load_no,
               TIMESTAMP '2024-02-01' AS received_at
        FROM (SELECT unnest(['🚗', 'ｚ', 'it''s', 'a\\b', '`x`', '-', ' ', 'NULL']) AS id)""",
    # Skew: one dealer has a third of all changes, many with tied timestamps or arriving late.
    "dealer_changes": """
        SELECT * REPLACE ([-1, 3, 3, 3, 40][load_no] AS load_no) FROM dealer_changes
        UNION ALL BY NAME
        SELECT 9000 + n AS change_id, (SELECT mode(dealer_id) FROM raw_sales) AS dealer_id,
               ['U', 'U', 'U', 'D', 'd', 'I', 'U'][1 + n * n % 7] AS change_type,
               TIMESTAMP '2023-09-03 00:30:00' + to_hours((n * 37 % 50) * 90) AS changed_at,
               [NULL, 'A', 'A'][1 + n % 3] AS dealer_name, 'basic' AS tier,
               [-1, 3, 40][1 + n // 7 % 3] AS load_no
        FROM range(75) t(n)
        UNION ALL BY NAME
        SELECT 8000 + n AS change_id, 'CHAIN' || n AS dealer_id, 'D' AS change_type,
               TIMESTAMP '2020-01-01' AS changed_at, 3 AS load_no,
               'CHAIN' || CASE n WHEN 0 THEN 0 WHEN 4 THEN 2 ELSE n + 1 END AS successor_id
        FROM range(16) t(n)""",
    "stored_facts": """
        FROM stored_facts
        UNION ALL
        SELECT * EXCLUDE (n) FROM (SELECT *, unnest(range(450)) n FROM (FROM stored_facts LIMIT 1))
        UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, NULL FROM range(2)""",
    # One dealer ID with many surrogate keys, and variants of one name shared by many IDs.
    "stored_dealers": """
        FROM stored_dealers
        UNION ALL
        SELECT -n, (SELECT mode(dealer_id) FROM raw_sales), 'Stale ' || n FROM range(1, 9) t(n)
        UNION ALL
        SELECT -100 - n, 'X' || n, ['Un Known', 'unknown', 'unknöwn', 'unknownn'][1 + n % 4]
        FROM range(12) t(n)""",
    # A file resent with different line numbers, a file missing its first line, and malformed lines.
    "extract_lines": """
        FROM extract_lines
        UNION ALL SELECT 900, line_no * line_no, line_text FROM extract_lines WHERE file_id = 1
        UNION ALL SELECT -5, line_no, line_text FROM extract_lines WHERE file_id = 1 AND line_no > 1
        UNION ALL
        SELECT 901, generate_subscripts(texts, 1)::INTEGER, unnest(texts)
        FROM (SELECT ['a,b,c,1,2,d,3,4,5,e,f,first',
                      'a,b,c,+1,-0,d,"3",004,,"e,""x"" ",f"g,""',
                      'a,b,c,1 ,2,d,3,4,5,e,f,g',
                      'a,b,c,1,2,d,3,4,5,e,f,"g"h',
                      'a,b,c,1,2,d,3,4,2147483648,e,f,g',
                      'a,b,c,1,2,d,3,4,5,e,f,g' || chr(13),
                      ',,,,,,,,,,,', '  ', chr(9)] AS texts)""",
}


def write_variant(source_dir: Path, target_dir: Path, queries: dict[str, str]) -> str:
    """Copy the tables in ``source_dir``, replacing those in ``queries`` with the query result."""
    with connect_duckdb(source_dir) as connection:
        for name in TABLES:
            relation = connection.sql(queries.get(name, f"FROM {name}"))
            relation.write_parquet(str(target_dir / f"{name}.parquet"))
    return str(target_dir)


def write_edge_case_data(source_dir: Path, target_dir: Path) -> str:
    return write_variant(source_dir, target_dir, EDGE_CASE_QUERIES)


def write_empty(source_dir: Path, target_dir: Path) -> str:
    return write_variant(
        source_dir, target_dir, {name: f"FROM {name} LIMIT 0" for name in TABLES}
    )
