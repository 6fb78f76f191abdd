"""Tests that loads avoid unnecessary reads and writes and clean up intermediate data."""

from dataclasses import replace
from threading import Event
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from starmart import Star, workspace
from starmart.operators import dimensions, integrity, skew
from starmart.operators.facts import StarTables
from starmart.plans import fact_table
from starmart.plans import star as loading
from tests.support import bag
from tests.till_star import SHOP, TILL_STAR, make_receipts, collect_takings


def day_keys_by_file(star: Star) -> dict[str, list[int]]:
    paths = (urlparse(uri).path for uri in star.current().fact.inputFiles())
    return {path: pq.ParquetFile(path).read()["day_key"].to_pylist() for path in paths}


def test_only_files_with_updated_facts_are_rewritten(spark):
    star = Star(spark, TILL_STAR)
    days = (5, 4, 3, 2, 1)
    star.load(
        make_receipts(spark, *[(shop, "T", day, 1, 1) for shop in "ab" for day in days])
    )
    initial_files = day_keys_by_file(star)
    assert sorted(initial_files.values()) == [[1, 1], [2, 2, 3, 3], [4, 4, 5, 5]]

    star.load(make_receipts(spark, *[("c", "T", day, 2, 2) for day in (1, 2, 4, None)]))
    files = day_keys_by_file(star)
    assert initial_files.keys() < files.keys()

    star.load(make_receipts(spark, ("a", "T", 4, 30, 3), ("d", "T", 1, 400, 3)))
    assert [files[path] for path in files.keys() - day_keys_by_file(star).keys()] == [
        [4, 4, 5, 5]
    ]
    assert bag(star.registered().fact.select("amount")) == {
        (1,): 9,
        (2,): 4,
        (30,): 1,
        (400,): 1,
    }


def test_range_partition_exceeding_folder_limit_is_compacted(spark, monkeypatch):
    monkeypatch.setattr(fact_table, "MOST_FOLDERS_PER_RANGE", 2)
    star = Star(spark, TILL_STAR)
    star.load(
        make_receipts(
            spark, *[(shop, "T", None, 1, load) for load, shop in enumerate("abc")]
        )
    )
    assert list(day_keys_by_file(star).values()) == [[None] * 3]
    assert collect_takings(star.registered()) == bag(
        (shop, "T", None, 1) for shop in "abc"
    )


def test_load_samples_once_assigns_only_new_keys_and_removes_temp_data(
    large, monkeypatch, tmp_path
):
    def track_input_row_counts(module, name: str) -> list[int]:
        counts, original = [], getattr(module, name)

        def wrapper(df, *args, **kwargs):
            counts.append(df.count())
            return original(df, *args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)
        return counts

    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    star = Star(large, TILL_STAR)
    star.load(make_receipts(large, ("a", "T", 1, 1, 1), ("b", "T", 1, 1, 1)))
    sample_counts = track_input_row_counts(skew, "_salt_counts")
    new_key_counts = track_input_row_counts(dimensions, "fill_keys")
    star.load(make_receipts(large, *[(shop, "T", 1, 1, 2) for shop in "aaaabc"]))
    assert (sample_counts, sorted(new_key_counts)) == ([6], [0, 1])
    assert [path.name.partition("_")[0] for path in tmp_path.glob("starmart/*")] == [
        "store"
    ]


def test_later_dimension_writes_are_not_visible_when_earlier_fact_merge_fails(
    spark, monkeypatch
):
    second_load_started = Event()

    def spy_merge_dimension(existing, batch, *args):
        if batch.load_no == 2:
            second_load_started.set()
        return dimensions.merge_dimension(existing, batch, *args)

    def fail_merge_facts(*_):
        assert second_load_started.wait(60)
        raise OSError("storage is away")

    star = Star(spark, TILL_STAR)
    raw_df = make_receipts(spark, ("a", "T", 1, 1, 1), ("b", "T", 2, 20, 2))
    with (
        monkeypatch.context() as patch,
        pytest.raises(OSError, match="storage is away"),
    ):
        patch.setattr(loading, "merge_dimension", spy_merge_dimension)
        patch.setattr(loading, "merge_facts", fail_merge_facts)
        star.load(raw_df)
    assert bag(star.registered().members(SHOP).select("shop", "shop_key")) == bag(
        [("a", 1)]
    )

    assert star.load(raw_df) == [1, 2]
    assert collect_takings(star.as_of(1)) == bag([("a", "T", 1, 1)])
    assert star.as_of(1).members(SHOP).count() == 1
    assert collect_takings(star.registered()) == bag(
        [("a", "T", 1, 1), ("b", "T", 2, 20)]
    )


def make_bulk_receipts(spark, *extra_rows):
    return make_receipts(
        spark, *[(f"s{n}", "T", n % 20, 1, 1) for n in range(200)], *extra_rows
    )


def test_unchanged_facts_are_not_joined_or_repartitioned(large):
    star = Star(large, TILL_STAR)
    star.load(make_bulk_receipts(large))
    with (
        patch.object(fact_table, "join_on", wraps=fact_table.join_on) as join_spy,
        patch.object(
            fact_table, "_write_ranges", wraps=fact_table._write_ranges
        ) as write_spy,
        patch.object(workspace, "_RELEASES", **{"get.return_value": None}),
    ):
        star.load(make_receipts(large, ("s3", "T", 3, 50, 2)))
    assert max(call.args[0].count() for call in join_spy.call_args_list) < 5
    assert write_spy.call_args.args[2].count() < 5
    assert bag(star.registered().fact.select("amount")) == {(1,): 199, (50,): 1}


def test_scd2_lookup_is_limited_to_restatement_candidates(large):
    star = Star(large, TILL_STAR.with_dimension(replace(SHOP, keep_history=True)))
    star.load(make_bulk_receipts(large))
    with (
        patch.object(
            StarTables, "widen", autospec=True, side_effect=StarTables.widen
        ) as widen_spy,
        patch.object(workspace, "_RELEASES", **{"get.return_value": None}),
    ):
        star.load(make_receipts(large, ("s3", "New", 3, 50, 2)))
    assert max(call.kwargs["facts"].count() for call in widen_spy.call_args_list) < 50
    assert bag(star.current().widen().select("town", "amount")) == {
        ("T", 1): 199,
        ("New", 50): 1,
    }


def test_scd2_versions_are_built_only_for_new_and_changed_members(large):
    shop_dim = replace(SHOP, keep_history=True)
    star = Star(large, TILL_STAR.with_dimension(shop_dim))
    star.load(make_bulk_receipts(large))
    second_load_rows = [(f"s{n}", "T", 30, 1, 2) for n in range(4, 201)]
    with (
        patch.object(
            dimensions, "extend_history", wraps=dimensions.extend_history
        ) as extend_spy,
        patch.object(
            StarTables, "widen", autospec=True, side_effect=StarTables.widen
        ) as widen_spy,
        patch.object(workspace, "_RELEASES", **{"get.return_value": None}),
    ):
        star.load(make_receipts(large, *second_load_rows, ("s3", None, 3, 50, 2)))
    assert [df.count() for df in extend_spy.call_args.args[:2]] == [1, 2]
    assert max(call.kwargs["facts"].count() for call in widen_spy.call_args_list) < 50
    versions = star.current().members(shop_dim).select("town", "valid_from", "valid_to")
    changes = [("T", 1, 2), (None, 2, None), ("T", 2, None)]
    assert bag(versions) == bag([("T", 1, None)] * 199 + changes)
    assert bag(star.current().widen().select("town", "amount")) == {
        ("T", 1): 396,
        (None, 50): 1,
    }


def test_key_lookup_on_wide_dimension_avoids_shuffle(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 100)
    shops = session.range(500).selectExpr(
        "string(id) shop", "id shop_key", "sha(string(id)) town"
    )
    fact = replace(TILL_STAR.fact, partition_key="shop_key")
    schema = replace(TILL_STAR, dimensions=(SHOP,), fact=fact, summaries=())
    star = StarTables(schema, {SHOP.table: workspace.materialize(shops)})
    df = workspace.materialize(
        session.range(50_000).selectExpr("id", "string(id % 600) shop")
    )

    def uses_sort_merge_join() -> bool:
        resolved = star.resolve_keys(df)
        assert (
            resolved.where("shop_key <=> if(id % 600 < 500, id % 600, NULL)").count()
            == 50_000
        )
        return (
            "SortMergeJoin" in resolved._jdf.queryExecution().executedPlan().toString()
        )

    assert not uses_sort_merge_join()
    monkeypatch.setattr("starmart.operators.facts.MOST_BROADCAST_KEY_BYTES", 1000)
    assert uses_sort_merge_join()


def test_integrity_check_joins_facts_only_to_orphan_keys(large):
    facts = large.range(12).selectExpr(
        "nullif(id, 11) AS shop_key", "id % 3 AS day_key"
    )
    dims = {
        d.table: large.range(10).toDF(d.surrogate_key) for d in TILL_STAR.dimensions
    }
    with patch.object(
        integrity, "lookup_each", wraps=integrity.lookup_each
    ) as lookup_spy:
        flagged_df = integrity.flag_orphan_facts(
            StarTables(TILL_STAR, {"takings": facts, **dims})
        )
    assert [keys_df.count() for keys_df in lookup_spy.call_args.args[1].values()] == [
        1,
        0,
    ]
    expected = [(key, key == 10) for key in (*range(11), None)]
    assert bag(flagged_df.select("shop_key", "broken_link")) == bag(expected)
