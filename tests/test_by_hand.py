"""Small hand-computed test cases covering nulls, ties, duplicates and division by zero."""

import datetime as dt

import pytest

from starmart import sales
from starmart.functions.numbers import sums_or_zero
from starmart.operators.cubes import cube_with_distinct_counts, rollup_with_subtotals
from starmart.operators.facts import StarTables
from starmart.operators.quality import (
    find_dependency_violations,
    find_duplicate_groups,
    profile_columns,
    build_rule_report,
)
from starmart.operators.ranking import with_cumulative_share
from starmart.operators.trends import like_for_like
from starmart.sales.data import SCHEMAS
from starmart.sources.store import Store
from tests.support import bag, make_sale, table
from tests.till_star import SHOP, TILL_STAR


@pytest.fixture
def folder(spark, tmp_path):
    """Return a function that writes the given tables to a data directory; the rest are empty."""

    def write_tables(**tables: list[tuple]) -> str:
        for name, schema in SCHEMAS.items():
            if name in tables:
                table(spark, schema, tables[name]).write.parquet(
                    f"{tmp_path}/{name}.parquet"
                )
            else:
                (tmp_path / f"{name}.parquet").mkdir()
        return str(tmp_path)

    return write_tables


@pytest.fixture
def tills(either) -> StarTables:
    shops = [(1, "a", "Bø"), (2, "a", None), (3, None, "")]
    facts = [(5, 1, 1), (5, 1, 1), (None, 2, None), (7, 3, 1), (-1, 9, 1)]
    tables = {
        "dim_shop": table(either, "shop_key BIGINT, shop STRING, town STRING", shops),
        "takings": table(
            either, "amount BIGINT, shop_key BIGINT, day_key BIGINT", facts
        ),
    }
    return StarTables(TILL_STAR, tables)


def test_dimension_load_preview(spark, folder):
    sale_rows = [
        make_sale(),
        make_sale(branch_id="B2", branch_name=None),
        make_sale(branch_id="B3", date_id=None),
    ]
    branches = [
        (9, "B1", "Stale"),
        (4, "B1", "North"),
        (5, "B2", "South"),
        (40, None, "X"),
    ]
    data_dir = folder(
        raw_sales=[*sale_rows, make_sale(), make_sale(branch_id=None, dealer_id=None)],
        stored_branches=branches,
        stored_models=[(-3, "Avr-M1")],
    )
    assert bag(sales.dimension_load_preview(spark, data_dir)) == bag(
        [
            ("branch", 3, 2, 1, 1, 41),
            ("dealer", 1, 0, 0, 1, 1),
            ("model", 1, 1, 0, 0, 1),
            ("date", 1, 0, 0, 1, 1),
        ]
    )


def test_similar_dealer_groups_are_transitive(either, folder):
    names = {
        "D3": "Car t",
        "D1": "carts",
        "D2": "PARTS",
        "D4": "Solo",
        "D5": None,
        "D6": " ",
    }
    names |= {"D7": "Twin", "D8": "twin", None: "Solo"}
    dealers = [(key, *dealer) for key, dealer in enumerate(names.items())]
    data_dir = folder(stored_dealers=[*dealers, (99, "D4", "Twin")])
    assert bag(sales.similar_dealer_groups(either, data_dir)) == bag(
        [
            ("D1", "D1", 3),
            ("D2", "D1", 3),
            ("D3", "D1", 3),
            ("D7", "D7", 2),
            ("D8", "D7", 2),
        ]
    )


def test_change_feed_reconciliation_and_audit_across_three_loads(spark, folder):
    load_1 = [make_sale(), make_sale(), make_sale(branch_id=None, revenue=None)]
    load_2 = [make_sale(load_no=2, revenue=200, units_sold=2, branch_name=None)]
    data_dir = folder(
        raw_sales=[*load_1, *load_2, make_sale(load_no=5, branch_id=None, revenue=7)]
    )

    feed = sales.fact_change_feed(spark, data_dir).drop(
        "dealer_id", "model_id", "date_id"
    )
    assert bag(feed) == bag(
        [
            (1, "B1", "insert", None, None, 200, 2),
            (1, None, "insert", None, None, None, 1),
            (5, None, "update", None, 1, 7, 1),
        ]
    )
    assert bag(sales.layer_reconciliation(spark, data_dir)) == bag(
        [(1, 3, 200, 2, 0, 0, 200), (2, 1, 200, 1, 1, 200, 0), (5, 1, 7, 1, 1, 7, 0)]
    )
    audit = sales.dimension_load_audit(spark, data_dir).where("dimension = 'branch'")
    assert bag(audit.drop("dimension")) == bag(
        [(1, 1, 0, 0, 1), (2, 0, 1, 0, 1), (5, 0, 0, 0, 1)]
    )


def test_normalizes_spellings_and_fills_missing_names(either, folder, tmp_path):
    inputs = [
        ("b1", "DT1", None),
        ("B1", "DT2", "Cafe\u0301\xa0\t Nord"),
        (" B1", "dt2", "Alt"),
        ("B1", "DT3", " "),
        ("B1", None, None),
        (None, "DT3", None),
    ]
    sale_rows = [
        make_sale(branch_id=branch, date_id=date, branch_name=name)
        for branch, date, name in inputs
    ]
    result = sales.normalize_sales(
        either, folder(raw_sales=sale_rows), str(tmp_path / "out")
    )
    assert bag(
        result.select("branch_id", "date_id", "branch_name", "changed_fields")
    ) == bag(
        [
            ("B1", "DT1", None, 1),
            ("B1", "DT2", "Café Nord", 1),
            ("B1", "DT2", "Alt", 2),
            ("B1", "DT3", "Café Nord", 1),
            ("B1", None, None, 0),
            (None, "DT3", None, 0),
        ]
    )
    changes = Store(either, str(tmp_path / "out")).read("respellings")
    assert changes.count() == 5 and ("date_id", "dt2", "DT2", 1) in bag(changes)


def test_rule_report(spark):
    rows = [(1, None, -1), (1, None, None), (1, 2, 5), (None, 2, 5)]
    df = table(spark, "g INT, k INT, n INT", rows)
    assert bag(build_rule_report(df, {"negative": df.n < 0}, ["g"], ["k"])) == bag(
        [
            (1, "negative", 3, 1, 1 / 3),
            (1, "repeated_key", 3, 2, 2 / 3),
            (None, "negative", 1, 0, 0),
            (None, "repeated_key", 1, 0, 0),
        ]
    )


def test_functional_dependency_violations(spark):
    pairs = [
        (1, "a"),
        (1, "a"),
        (1, None),
        (1, None),
        (1, "b"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
    ]
    violations = find_dependency_violations(
        table(spark, "k INT, v STRING", pairs), "k", ["v"]
    )
    assert bag(violations) == bag([(1, 3, 5, 3)])


def test_column_profile_compares_numeric_columns_numerically(spark):
    rows = [(1, 10, "10", None), (1, 9, "9", None), (1, None, "9", None)]
    df = table(spark, "g INT, n INT, t STRING, nothing STRING", rows)
    assert bag(profile_columns(df, ["g"], ["n", "t", "nothing"])) == bag(
        [
            (1, "n", 3, 1, 2, "9", "10", "9", 1),
            (1, "t", 3, 0, 2, "10", "9", "9", 2),
            (1, "nothing", 3, 3, 0, None, None, None, 0),
        ]
    )


def test_duplicate_groups_require_same_texts_in_same_order(either):
    files = {1: "aab", 2: "aba", 3: "aab", 4: "b", 5: "aab", 6: "aa"}
    lines = [
        (f, f * n, text) for f, texts in files.items() for n, text in enumerate(texts)
    ]
    duplicates = find_duplicate_groups(
        table(either, "f INT, n INT, t STRING", lines), "f", "n", "t"
    )
    assert bag(duplicates) == bag([(3, 1), (5, 1)])


def test_cube_distinguishes_null_group_from_grand_total(spark):
    rows = [(1, "x", 2), (1, "x", 3), (None, "x", None), (2, None, 1)]
    df = table(spark, "a INT, who STRING, n INT", rows)
    assert bag(
        cube_with_distinct_counts(df, {"a": "by_a"}, ["n"], {"members": "who"})
    ) == bag(
        [(True, 1, 5, 1), (True, None, None, 1), (True, 2, 1, 0), (False, None, 6, 1)]
    )


def test_rollup_computes_share_of_parent_subtotal(either):
    rows = [(None, None, 1), (None, 1, 3), (1, 1, 2), (1, 2, -2)]
    df = table(either, "a INT, b INT, n INT", rows)
    assert bag(rollup_with_subtotals(df, ["a", "b"], sums_or_zero("n"), "n")) == bag(
        [
            (0, None, None, 4, None),
            (1, None, None, 4, 1),
            (1, 1, None, 0, 0),
            (2, None, None, 1, 0.25),
            (2, None, 1, 3, 0.75),
            (2, 1, 1, 2, None),
            (2, 1, 2, -2, None),
        ]
    )


def test_drill_through_includes_duplicates_and_all_surrogate_keys_of_a_member(
    either, tills
):
    cells = table(either, "shop STRING, place INT", [("a", 1), (None, 2), ("z", 3)])
    facts = tills.facts_behind(cells, {"shop": SHOP}).select("place", "town", "amount")
    assert bag(facts) == bag([(1, "Bø", 5), (1, "Bø", 5), (1, None, None)])


def test_like_for_like(spark):
    q1_2022 = dt.date(2022, 1, 1)
    q1_2023 = dt.date(2023, 1, 1)
    q1_2024 = dt.date(2024, 1, 1)
    rows = [
        ("a", q1_2022, 4),
        ("lost", q1_2022, 9),
        ("a", q1_2023, 3),
        ("a", dt.date(2023, 3, 31), 3),
    ]
    df = table(
        spark,
        "m STRING, d DATE, n INT",
        [*rows, ("new", q1_2023, None), ("new", q1_2024, 5)],
    )
    assert bag(like_for_like(df, "m", "d", "n")) == bag(
        [
            (q1_2022, 0, 2, 0, 0, 0, 13, 0, None),
            (q1_2023, 1, 1, 1, 6, 4, 0, 9, 0.5),
            (q1_2024, 1, 0, 1, 5, 0, 0, 6, None),
        ]
    )


def test_cumulative_share_breaks_ties_by_name(either):
    df = table(either, "m STRING, n INT", [("c", 2), ("z", 4), ("b", 2)])
    ranked = with_cumulative_share(df, "n", "m").select(
        "m", "position", "running_total", "running_share"
    )
    assert bag(ranked) == bag([("z", 1, 4, 0.5), ("b", 2, 6, 0.75), ("c", 3, 8, 1)])
