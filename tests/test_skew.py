"""Operators return correct results and keep partitions balanced when keys are skewed."""

from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.history import join_as_of_day
from starmart.operators.keys import fill_keys, get_max_surrogate_key
from starmart.operators.ordering import ordered_groups
from starmart.operators.ranking import top_n_per_group, with_rank
from starmart.operators.skew import COPIES_PER_BLOCK, find_salts, lookup, repeat_rows
from starmart.specs import ChangeFeed
from starmart.workspace import materialize
from tests.support import bag, get_physical_plan, table


def largest_task_share(df) -> float:
    # Materialize first so the optimizer cannot eliminate the stage being measured.
    task_df = materialize(df.withColumn("task", F.spark_partition_id()))
    sizes = [size for _, size in task_df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def wide(large):
    session = large.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


@pytest.fixture(scope="module", params=["8", "NULL"])
def lopsided(request, wide):
    """Return a single-partition DataFrame in which half of the rows share one key."""
    df = wide.range(0, 32_000, numPartitions=1)
    return df.selectExpr(f"if(id % 2 = 0, {request.param}, id) AS key", "id")


def test_find_salts_detects_only_skewed_keys(lopsided):
    assert list(find_salts(lopsided, {"hot": ["key"], "even": ["key", "id"]})) == [
        "hot"
    ]


def test_salt_uses_row_order_only_when_stable_across_task_retries(lopsided):
    def get_salt_expr(df) -> str:
        return find_salts(df, {"hot": ["key"]})["hot"].for_rows

    assert "monotonically_increasing_id" in get_salt_expr(
        materialize(lopsided).where("id > 0")
    )
    assert "monotonically_increasing_id" not in get_salt_expr(
        lopsided.repartition("id")
    )


def test_lookup_distributes_duplicate_rows_across_partitions(lopsided, wide):
    joined_df = lookup(
        lopsided.select("key"),
        wide.range(32_000).selectExpr("id AS key", "id"),
        ["key"],
    )
    assert joined_df.count() == 32_000
    assert largest_task_share(joined_df) < 0.2


def test_lookup_partitioning_is_deterministic(lopsided, wide):
    joined_df = lookup(
        lopsided, wide.range(100).selectExpr("id AS key", "-id AS label"), ["key"]
    )
    first, second = (
        bag(joined_df.select("id", F.spark_partition_id())) for _ in range(2)
    )
    assert first == second


def test_window_distributes_skewed_group_across_partitions(lopsided):
    numbered_df = (
        ordered_groups(lopsided, ["key"], ["id"]).with_position("position").rows
    )
    assert numbered_df.where("id % 2 = 0 AND position != id / 2 + 1").isEmpty()
    assert largest_task_share(numbered_df) < 0.25


def test_as_of_join_distributes_hot_key_across_partitions(lopsided, wide):
    changes_df = wide.range(100).selectExpr(
        "8L AS key", "TIMESTAMP_NTZ '2020-01-01' AS at", "id AS n", "id AS v"
    )
    df = lopsided.selectExpr("key", "DATE '2020-06-01' AS day")
    joined_df = join_as_of_day(
        df, changes_df, ChangeFeed("key", "at", "n", ("v",)), "day"
    )
    assert joined_df.where("NOT version.v <=> if(key = 8, 99, NULL)").isEmpty()
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize("nulls_match", [False, True])
def test_salting_preserves_results_for_each_join_type(large, nulls_match):
    left = [
        (key, n) for n, key in enumerate([1] * 20 + [None] * 20 + [2] * 20 + [3, 4])
    ]
    right = {1: "one", None: "none", 3: "three", 5: "five"}
    left_df = table(large, "key INT, n INT", left)
    right_df = table(large, "key BIGINT, label STRING", right.items())

    def get_label(key):
        return right.get(key) if key is not None or nulls_match else None

    def run_join(how):
        return bag(lookup(left_df, right_df, ["key"], how, nulls_match=nulls_match))

    assert run_join("left") == bag((key, n, get_label(key)) for key, n in left)
    assert run_join("inner") == bag(
        (key, n, get_label(key)) for key, n in left if get_label(key)
    )
    assert run_join("left_semi") == bag(row for row in left if get_label(row[0]))
    assert run_join("left_anti") == bag(row for row in left if not get_label(row[0]))


def test_repeat_rows_splits_large_counts_across_partitions(large):
    count = 12 * COPIES_PER_BLOCK + 1
    repeated_df = repeat_rows(
        table(large, "times BIGINT", [(2,), (count,)]), F.col("times"), "n"
    )
    counts_df = repeated_df.groupBy("times").agg(
        F.count("*"), F.count_distinct("n"), F.max("n")
    )
    assert bag(counts_df) == bag([(2, 2, 2, 2), (count, count, count, count)])
    assert largest_task_share(repeated_df) < 0.6


@given(
    st.lists(
        st.tuples(st.sampled_from([None, "a", "a", "a", "b"]), st.integers(-5, 5)),
        min_size=12,
        max_size=40,
    )
)
def test_ordered_groups_match_reference_implementation(either, entries):
    rows = [(group, position, value) for position, (group, value) in enumerate(entries)]
    actual = (
        ordered_groups(table(either, "g STRING, at INT, v INT", rows), ["g"], ["at"])
        .with_sums(running={"running": "v"}, whole={"total": "v"})
        .with_previous("before", "v")
        .with_next("after", "v")
    )
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    expected = []
    for group_rows in groups.values():
        values = [value for *_, value in group_rows]
        for row, running_total, lag, lead in zip(
            group_rows, accumulate(values), [None, *values], [*values[1:], None]
        ):
            expected.append((*row, running_total, sum(values), lag, lead))
    assert bag(actual.rows) == bag(expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_dense_and_ordered_for_any_partitioning(either, partitions):
    ids = sorted(["", " ", "Z", "a", "é", "ｚ", "🚗", *(f"id{n}" for n in range(200))])
    df = table(either, "id STRING", [(value,) for value in reversed(ids)]).repartition(
        partitions
    )
    keyed_df = fill_keys(df, "key", ["id"], after=2**40)
    assert bag(keyed_df) == bag(
        (value, 2**40 + n) for n, value in enumerate(ids, start=1)
    )
    assert get_max_surrogate_key(keyed_df.limit(0), "key") == 0


def test_fill_keys_preserves_existing_keys(large):
    df = table(
        large, "id INT, key BIGINT", [(n, n if n % 2 else None) for n in range(10)]
    )
    assert bag(fill_keys(df, "key", ["id"], after=9)) == bag(
        (n, n if n % 2 else 10 + n // 2) for n in range(10)
    )


def test_ties_share_a_rank_and_leave_gaps(either):
    df = table(
        either, "g INT, v INT", [(1, 9), (1, 5), (1, 5), (1, 5), (1, -1), (None, 5)]
    )
    assert bag(with_rank(df, ["g"], "v", "rank")) == bag(
        [(1, 9, 1), *[(1, 5, 2)] * 3, (1, -1, 5), (None, 5, 1)]
    )


def test_top_n_applies_partial_limit_before_shuffle(wide):
    df = wide.range(0, 100, numPartitions=4).selectExpr("id % 2 AS key", "id")
    plan = get_physical_plan(top_n_per_group(df, ["key"], "id", "id", 3, rank="rank"))
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")
