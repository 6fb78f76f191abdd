"""Tests for star schema loads, including replay, failure recovery and rollback."""

from dataclasses import replace

import pytest

from starmart import Star, StarSchema, Summary
from starmart.sales.loads.recovery import SimulatedLoadFailure, FaultInjectingStar
from starmart.sales.model import BRANCH, CALENDAR, DATE, DEALER, FACT, SALES_STAR
from tests.support import bag, raw, make_sale, table
from tests.till_star import SHOP, THREE_LOADS, TILL_STAR, make_receipts, collect_takings


def collect_star_tables(star):
    return {name: bag(df) for name, df in star.current().tables.items()}


def test_initial_load_matches_hand_computed_result(spark):
    star = Star(spark, SALES_STAR)
    star.load(
        raw(
            spark,
            make_sale(branch_id="B2", revenue=300, units_sold=2),
            make_sale(branch_id="B2", revenue=300, units_sold=2),
            make_sale(model_id="Plain", date_id="DT02", dealer_name="Alpha, Ltd"),
            make_sale(model_id="-Lead", dealer_id=None, units_sold=0),
            make_sale(model_id="A-B-C", revenue=None),
        )
    )
    columns = [
        "model_name",
        "dealer_name",
        "revenue",
        "revperunit",
        *SALES_STAR.surrogate_keys,
    ]
    assert bag(star.registered().widen().select(*columns)) == bag(
        [
            ("Avr", "Alpha, Ltd", 600, 150.0, 2, 1, 3, 1),
            ("Plain", "Alpha, Ltd", 100, 100.0, 1, 1, 4, 2),
            ("", None, 100, None, 1, None, 1, 1),
            ("A", "Alpha, Ltd", None, None, 1, 1, 2, 1),
        ]
    )
    assert star.layers.table("conformed.sales").count() == 5


def test_incremental_load_preserves_keys_and_updates_measures_and_attributes(either):
    star = Star(either, TILL_STAR)
    star.load(
        make_receipts(
            either, ("m", "Old", 5, 10, 1), (None, None, 5, 1, 1), ("z", "Far", 5, 7, 1)
        )
    )
    star.load(
        make_receipts(
            either, ("m", None, 5, 11, 2), (None, None, 5, 2, 2), ("a", "New", 6, 5, 2)
        )
    )

    tables = star.current()
    assert bag(tables.members(SHOP)) == bag(
        [("m", None, 1), ("z", "Far", 2), ("a", "New", 3)]
    )
    assert collect_takings(tables) == bag(
        [("m", None, 5, 11), (None, None, 5, 2), ("z", "Far", 5, 7), ("a", "New", 6, 5)]
    )
    assert collect_takings(star.as_of(1)) == bag(
        [("m", "Old", 5, 10), (None, None, 5, 1), ("z", "Far", 5, 7)]
    )
    assert collect_takings(star.as_of(0)) == bag([])


def test_replays_and_empty_batches_leave_tables_unchanged(spark, tmp_path):
    receipts_df = make_receipts(spark, *THREE_LOADS)
    initial_star = Star(spark, TILL_STAR, str(tmp_path))
    assert initial_star.load(receipts_df.where("load_no = 1")) == [1]

    star = Star(spark.newSession(), TILL_STAR, str(tmp_path))
    assert star.load(receipts_df) == [2, 3]
    expected = collect_star_tables(star)
    assert star.load(receipts_df) == []
    assert star.load(receipts_df.limit(0)) == []
    assert star.load(receipts_df, replay=True) == [3]
    assert collect_star_tables(star) == expected
    assert star.log.finished == [1, 2, 3]


def test_combined_loads_produce_same_facts_as_sequential_loads(spark):
    star = Star(spark, TILL_STAR)
    rows = [*THREE_LOADS, ("b", "Right", 1, 4, 3), ("b", "Right", 1, 4, 3)]
    assert star.load(make_receipts(spark, *rows), together=True) == [1, 2, 3]
    assert collect_takings(star.current()) == bag(
        [
            ("b", "Right", 1, 8),
            ("b", "Right", 2, 999),
            ("x", "Nowhere", 9, 999),
            ("a", "New", 3, 30),
        ]
    )


def test_empty_first_batch_creates_typed_tables_without_using_load_number(spark):
    star = Star(spark, TILL_STAR)
    assert star.load(make_receipts(spark)) == []
    assert star.layers.table("curated.dim_shop").dtypes[-1] == ("shop_key", "bigint")
    assert star.layers.table("curated.takings").count() == 0
    assert star.load(make_receipts(spark, ("a", "T", 1, 1, 0))) == [0]


def test_unnumbered_batches_are_assigned_next_load_number(spark):
    star = Star(spark, TILL_STAR)
    batch_df = make_receipts(spark, *THREE_LOADS).drop("load_no")
    assert (star.load(batch_df), star.load(batch_df)) == ([1], [2])
    assert ("b", "Wrong", 2, 1019) in collect_takings(star.current())


def test_null_load_number_is_rejected(spark):
    with pytest.raises(ValueError, match="no integer value"):
        Star(spark, TILL_STAR).load(make_receipts(spark, ("a", "T", 1, 1, None)))


def test_failed_load_resumes_with_same_surrogate_keys(spark, tmp_path):
    receipts_df = make_receipts(spark, *THREE_LOADS[:4])
    with pytest.raises(SimulatedLoadFailure):
        FaultInjectingStar(spark, TILL_STAR, str(tmp_path), stop_in_load=2).load(
            receipts_df
        )

    star = Star(spark, TILL_STAR, str(tmp_path))
    members = bag(star.current().members(SHOP))
    assert star.log.finished == [1]
    assert star.registered().fact.count() == 2
    assert star.load(receipts_df) == [2]
    assert bag(star.current().members(SHOP)) == members
    assert star.registered().fact.count() == 3


@pytest.mark.parametrize(
    ("withdrawn", "left"),
    [
        (2, [("b", "Old", 1, 10), ("b", "Old", 2, 20), ("a", "New", 3, 30)]),
        (3, [("b", "Wrong", 1, 10), ("b", "Wrong", 2, 999), ("x", "Nowhere", 9, 999)]),
    ],
)
def test_combined_loads_can_be_read_and_rolled_back_individually(
    spark, withdrawn, left
):
    star = Star(spark, TILL_STAR)
    star.load(make_receipts(spark, *THREE_LOADS), together=True)
    assert collect_takings(star.as_of(withdrawn - 1)) == bag(
        row for row in left if row[0] != "a"
    )
    star.withdraw(withdrawn)
    assert collect_takings(star.registered()) == bag(left)
    assert star.log.finished == [1, 5 - withdrawn]


def test_calendar_dimension_retains_dates_from_earlier_loads(spark):
    star = Star(spark, SALES_STAR.with_dimension(CALENDAR))
    for days in ([30, 28], [28, 2], [None]):
        star.load_conformed(raw(spark, *(make_sale(sale_day=day) for day in days)))
        star.load_dimensions(CALENDAR)
    (member,) = star.current().members(CALENDAR).collect()
    assert (member.calendar_date.day, member.dates_seen, member.iso_weekday) == (
        30,
        3,
        2,
    )


def test_schema_change_takes_effect_on_next_load(spark):
    initial_star = Star(spark, TILL_STAR.with_dimension(replace(SHOP, attributes=())))
    initial_star.load(
        make_receipts(
            spark, ("z", "T", 1, 1, 1), *[("a", "T", d, d, 1) for d in range(2, 6)]
        )
    )

    evolved_schema = replace(
        TILL_STAR, fact=replace(TILL_STAR.fact, keys_per_partition=4)
    )
    star = Star(spark, evolved_schema, initial_star.store.location)
    star.load(make_receipts(spark, ("a", "Town", 5, 50, 2)))
    assert collect_takings(star.registered()) == bag(
        [
            ("z", None, 1, 1),
            *[("a", "Town", d, d) for d in range(2, 5)],
            ("a", "Town", 5, 50),
        ]
    )


def test_rolled_back_load_is_fully_reverted_and_not_reloaded(spark):
    receipts_df = make_receipts(spark, *THREE_LOADS)
    star = Star(spark, TILL_STAR)
    star.load(receipts_df)
    star.withdraw(2)

    expected = bag([("b", "Old", 1, 10), ("b", "Old", 2, 20), ("a", "New", 3, 30)])
    assert collect_takings(star.registered()) == expected
    assert bag(star.current().members(SHOP)) == bag([("b", "Old", 1), ("a", "New", 2)])
    assert Star(spark, TILL_STAR, star.store.location).load(receipts_df) == []
    with pytest.raises(ValueError, match="not among the finished"):
        star.withdraw(7)
    star.rebuild(receipts_df)
    assert collect_takings(star.current()) == expected


def test_initial_load_can_be_rolled_back(spark):
    star = Star(spark, TILL_STAR)
    star.load(make_receipts(spark, *THREE_LOADS[2:]))
    star.withdraw(2)
    assert collect_takings(star.registered()) == bag([("a", "New", 3, 30)])
    star.withdraw(3)
    assert collect_takings(star.registered()) == bag([])


def test_interrupted_rollback_is_completed_by_next_load(spark, tmp_path):
    Star(spark, TILL_STAR, str(tmp_path)).load(make_receipts(spark, *THREE_LOADS[2:]))
    with pytest.raises(SimulatedLoadFailure):
        FaultInjectingStar(spark, TILL_STAR, str(tmp_path), stop_in_load=3).withdraw(2)

    star = Star(spark, TILL_STAR, str(tmp_path))
    star.load(make_receipts(spark))
    assert collect_takings(star.current()) == bag([("a", "New", 3, 30)])
    assert (star.log.finished, star.log.withdrawn) == ([3], (2,))


def test_facts_keep_their_scd2_version_until_restated(either):
    shop = replace(SHOP, keep_history=True)
    schema = replace(
        TILL_STAR.with_dimension(shop), summaries=(Summary("by_shop", ("shop",)),)
    )
    receipts_df = make_receipts(
        either, ("a", "Old", 1, 10, 1), ("a", "Old", 2, 20, 1), ("a", "New", 2, 25, 2)
    )
    star = Star(either, schema)
    star.load(receipts_df, together=True)
    star.load(receipts_df, replay=True)

    tables = star.current()
    assert collect_takings(tables) == bag([("a", "Old", 1, 10), ("a", "New", 2, 25)])
    assert bag(tables.members(shop)) == bag(
        [("a", "Old", 1, 1, 2, False), ("a", "New", 2, 2, None, True)]
    )
    assert bag(tables.tables["by_shop"]) == bag([("a", 2, 35, 2)])


def test_new_summary_is_backfilled_from_earlier_loads(spark):
    star = Star(spark, TILL_STAR)
    star.load(make_receipts(spark, *THREE_LOADS[:2]))
    schema = replace(TILL_STAR, summaries=(Summary("by_shop", ("shop",)),))
    star = Star(spark, schema, star.store.location)
    star.load(make_receipts(spark, THREE_LOADS[-1]))
    assert bag(star.layers.table("curated.by_shop")) == bag(
        [("b", 2, 30, 1), ("a", 1, 30, 3)]
    )


def test_imported_members_keep_surrogate_keys_until_rebuild(spark):
    shops_df = table(
        spark,
        "shop_key BIGINT, shop STRING, town STRING",
        [(2**40, "a", "Stale"), (7, "a", None), (3, None, "Nameless")],
    )
    days_df = table(spark, "day_key BIGINT, day INT", [(50, 1)])
    facts_df = table(
        spark,
        "amount BIGINT, shop_key BIGINT, day_key BIGINT",
        [(1, 7, 50), (2, 7, 50), (3, 3, 50)],
    )
    receipts_df = make_receipts(spark, ("a", "Fresh", 1, 10, 1), ("b", "New", 1, 20, 1))
    star = Star(spark, TILL_STAR)
    star.adopt({"dim_shop": shops_df, "dim_day": days_df, "takings": facts_df})
    star.load(receipts_df)

    assert bag(star.current().members(SHOP)) == bag(
        [
            ("a", "Fresh", 2**40),
            ("a", "Fresh", 7),
            (None, "Nameless", 3),
            ("b", "New", 2**40 + 1),
        ]
    )
    assert bag(star.current().fact.select("amount", "shop_key")) == bag(
        [(10, 7), (3, 3), (20, 2**40 + 1)]
    )
    star.rebuild(receipts_df)
    assert bag(star.registered().fact.select("amount", "shop_key")) == bag(
        [(10, 1), (20, 2)]
    )


def test_new_member_does_not_reuse_key_of_orphaned_facts(spark):
    star = Star(spark, TILL_STAR)
    star.adopt(
        {
            "dim_shop": table(
                spark, "shop_key BIGINT, shop STRING, town STRING", [(1, "a", "T")]
            ),
            "dim_day": table(spark, "day_key BIGINT, day INT", [(1, 1)]),
            "takings": table(
                spark, "amount BIGINT, shop_key BIGINT, day_key BIGINT", [(5, 2, 1)]
            ),
        }
    )
    star.load(make_receipts(spark, ("b", "New", 1, 20, 1)))
    assert collect_takings(star.current()) == bag(
        [(None, None, 1, 5), ("b", "New", 1, 20)]
    )


def test_fact_cannot_be_partitioned_by_scd2_key():
    with pytest.raises(ValueError, match="Type 1"):
        StarSchema("sales", (BRANCH, DEALER, replace(DATE, keep_history=True)), FACT)


def test_summary_cannot_be_grouped_by_mutable_attribute():
    with pytest.raises(ValueError, match="can only be grouped by"):
        replace(TILL_STAR, summaries=(Summary("by_town", ("town",)),))
