"""Tests for upserts and batch schema enforcement."""

from decimal import Decimal

import pytest
from pyspark.sql.types import DataType, StructType

from starmart.operators.merge import (
    DuplicateKeyError,
    deduplicate_by_first_arrival,
    upsert,
)
from starmart.operators.quality import (
    TotalsMismatchError,
    cleanse,
    require_equal_totals,
)
from starmart.operators.schema import (
    SchemaError,
    change_types,
    split_by_schema,
    is_lossless_cast,
)
from tests.support import bag, table

COLUMNS = "k STRING, v BIGINT"


def test_upsert_replaces_all_matching_rows_and_is_null_safe(either):
    target_df = table(
        either, COLUMNS, [("a", 1), ("a", 2), (None, 3), ("b", 4), ("b", 4)]
    )
    source_df = table(
        either, "v BIGINT, k STRING", [(None, "a"), (30, None), (50, "c")]
    )
    expected = bag([("a", None), (None, 30), ("b", 4), ("b", 4), ("c", 50)])
    merged_df = upsert(target_df, source_df, ["k"])
    assert bag(merged_df) == expected
    assert bag(upsert(merged_df, source_df, ["k"])) == expected


def test_upsert_rejects_duplicate_source_keys(spark):
    with pytest.raises(DuplicateKeyError, match="2 rows have the key {'k': None}"):
        upsert(
            table(spark, COLUMNS, []),
            table(spark, COLUMNS, [(None, 1), (None, 2)]),
            ["k"],
        )


def test_upsert_of_wider_batch_requires_schema_evolution(spark):
    target_df = table(spark, COLUMNS, [("old", 2**63 - 1)])
    source_df = table(
        spark,
        "k STRING, v DECIMAL(22,2), note STRING",
        [("new", Decimal("0.25"), "hi")],
    )
    with pytest.raises(SchemaError, match="unknown columns: \\['note'\\]"):
        upsert(target_df, source_df, ["k"])
    with pytest.raises(SchemaError, match="from bigint to decimal"):
        upsert(target_df, source_df.drop("note"), ["k"])
    assert bag(upsert(target_df, source_df, ["k"], evolve=True)) == bag(
        [("old", 2**63 - 1, None), ("new", Decimal("0.25"), "hi")]
    )


@pytest.mark.parametrize(
    "columns",
    ["k STRING, v INT", "k STRING, v STRING", "k STRING, v DECIMAL(20,2)", "k STRING"],
)
def test_schema_evolution_rejects_breaking_changes(spark, columns):
    with pytest.raises(SchemaError):
        upsert(table(spark, COLUMNS, []), table(spark, columns, []), ["k"], evolve=True)


@pytest.mark.parametrize(
    ("old", "new", "expected"),
    [
        ("int", "bigint", True),
        ("int", "double", True),
        ("bigint", "double", False),
        ("float", "double", True),
        ("decimal(5,2)", "decimal(7,3)", True),
        ("decimal(5,2)", "decimal(5,3)", False),
        ("array<int>", "array<bigint>", True),
        ("date", "timestamp", False),
    ],
)
def test_detects_lossless_casts(spark, old, new, expected):
    assert is_lossless_cast(DataType.fromDDL(old), DataType.fromDDL(new)) is expected


def test_strings_are_cast_strictly_and_rejected_rows_keep_raw_values(spark):
    valid = {" +007 ": 7, "-2147483648": -(2**31), "": None, "  ": None, None: None}
    invalid = [
        "3.0",
        "1e3",
        "1,000",
        "NULL",
        "\t4",
        "4\n",
        "٣",
        "2147483648",
        "+",
        "1 2",
    ]
    batch_df = table(
        spark, "n STRING, id STRING", [(text, text) for text in [*valid, *invalid]]
    )
    accepted_df, rejected_df = split_by_schema(
        batch_df, StructType.fromDDL("id STRING, n INT")
    )
    assert bag(accepted_df) == bag(valid.items())
    assert bag(rejected_df) == bag((text, text, "n") for text in invalid)


@pytest.mark.parametrize(
    "columns", ["id STRING", "id STRING, n STRING, surprise STRING"]
)
def test_batch_with_missing_or_extra_columns_is_rejected(spark, columns):
    with pytest.raises(SchemaError):
        split_by_schema(
            table(spark, columns, []), StructType.fromDDL("id STRING, n INT")
        )


def test_casting_unknown_column_raises(spark):
    with pytest.raises(SchemaError, match="missing columns: \\['w'\\]"):
        change_types(table(spark, COLUMNS, []), {"w": "string"})


def test_cleanse_is_idempotent(spark):
    nbsp = "\N{NO-BREAK SPACE}"
    df = table(
        spark, "a STRING, b STRING, n INT", [(" x\t y\r\n", "\t", 1), (nbsp, None, 2)]
    )
    cleansed_df = cleanse(df)
    assert bag(cleansed_df) == bag([("x\t y", None, 1, 2), (nbsp, None, 2, 0)])
    assert bag(cleanse(cleansed_df)) == bag([("x\t y", None, 1, 0), (nbsp, None, 2, 0)])


def test_deduplication_takes_all_columns_from_earliest_row(spark):
    df = table(
        spark,
        "k STRING, load_no INT, at INT",
        [(None, 1, 9), (None, 3, 5), (None, 2, 5)],
    )
    assert bag(deduplicate_by_first_arrival(df, ["at", "load_no"])) == bag(
        [(None, 2, 5, 3)]
    )


def test_totals_mismatch_raises(spark):
    df = table(spark, COLUMNS, [("a", 1), ("b", 2)])
    require_equal_totals(df, table(spark, COLUMNS, [("c", 3), ("d", None)]), ["v"])
    with pytest.raises(TotalsMismatchError):
        require_equal_totals(df, df.limit(1), ["v"])
