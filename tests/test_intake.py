"""Tests for the ingestion data quality gate and source schema evolution."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import Gate, Star, Store
from starmart.operators.schema import SchemaError
from starmart.plans.extracts import copy_above_mark
from starmart.plans.gate import GATE_LOG, QUARANTINE
from starmart.specs import RAW
from tests.support import bag, table
from tests.till_star import SHOP, TILL_STAR, make_receipts, collect_takings

QUALITY_GATE = Gate(
    True, lambda: {"no_shop": F.isnull("shop"), "negative": F.col("amount") < 0}
)
WIDENED_SCHEMA = """shop STRING, town STRING, day INT, amount DECIMAL(22, 2), load_no INT,
           edit INT, tags ARRAY<INT>"""


def test_every_row_is_loaded_or_quarantined_once(spark):
    invalid_rows = [
        (" ", "T", 1, -1, 1),
        ("x ", "T", 1, -2, 2),
        ("a", "Wrong", 1, -3, 3),
    ]
    receipts_df = make_receipts(
        spark, (" a\t", "T", 1, 5, 1), ("b", "", 2, 7, 3), *invalid_rows
    )
    star = Star(spark, TILL_STAR, gate=QUALITY_GATE)
    assert star.load(receipts_df) == [1, 2, 3]
    assert star.load(receipts_df, replay=True) == [3]
    star.deliver(
        make_receipts(spark, ("b", None, 2, 10, 3), invalid_rows[2]), delivery_no=1
    )
    star.withdraw(2)

    assert collect_takings(star.current()) == bag(
        [("a", "T", 1, 5), ("b", None, 2, 17)]
    )
    assert star.current().members(SHOP).count() == 2
    reasons = ["no_shop,negative", *["negative"] * 3]
    quarantined = [
        (*row, reason) for row, reason in zip([*invalid_rows, invalid_rows[2]], reasons)
    ]
    assert bag(star.store.read(QUARANTINE)) == bag(quarantined)
    assert bag(star.layers.table(GATE_LOG)) == bag(
        [(1, 2, 1, 1), (2, 1, 0, 1), (3, 4, 2, 2)]
    )


def test_quality_gate_applies_to_batch_without_load_number(spark):
    star = Star(spark, TILL_STAR, gate=QUALITY_GATE)
    star.load(
        make_receipts(spark, ("a", "T", 1, 5, 0), (None, "T", 1, 5, 0)).drop("load_no")
    )
    assert collect_takings(star.current()) == bag([("a", "T", 1, 5)])
    assert bag(star.store.read(GATE_LOG)) == bag([(1, 2, 1, 1)])


def test_schema_evolution_is_opt_in_and_backward_compatible(spark, tmp_path):
    schema = replace(
        TILL_STAR, fact=replace(TILL_STAR.fact, revision="edit", details=("tags",))
    )
    star = Star(spark, schema, str(tmp_path))
    star.load(make_receipts(spark, *[("a", "T", day, 2**62, 1) for day in (1, 2)]))
    updates = [
        ("a", "T", 2, Decimal("0.25"), 2, 8, [2, None]),
        ("a", "T", 2, Decimal(9), 2, 7, []),
    ]
    widened_df = table(spark, WIDENED_SCHEMA, updates)
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(SchemaError, match="ask for evolution"):
        star.load(widened_df)
    with pytest.raises(SchemaError, match="amount is bigint and string"):
        star.load(widened_df.withColumn("amount", F.lit("many")), evolve=True)
    assert set(tmp_path.rglob("*")) == files_before

    star.load(widened_df, evolve=True)
    star.load(make_receipts(spark, *[("b", "T", 3, 4, 3)] * 2))
    assert bag(
        star.registered().fact.select("shop_key", "amount", "edit", "tags")
    ) == bag(
        [(1, 2**62, None, None), (1, Decimal("0.25"), 8, [2, None]), (2, 8, None, None)]
    )


def test_watermark_copy_supports_schema_evolution(spark):
    store = Store(spark)
    copy_above_mark(store, table(spark, "code INT", [(1,)]), "code", run_no=1)
    widened_df = table(spark, "code BIGINT, note STRING", [(1, "old"), (2, "new")])
    with pytest.raises(SchemaError):
        copy_above_mark(store, widened_df, "code", run_no=2)
    copy_above_mark(store, widened_df, "code", run_no=2, evolve=True)
    assert bag(store.read(RAW)) == bag([(1, 1, None), (2, 2, "new")])
