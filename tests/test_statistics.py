"""Test quantiles, sampling, sketches, trends and ML models on small tables with known results."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from starmart.operators.forecasts import forecast_months
from starmart.operators.peers import segment, recommend_items
from starmart.operators.quantiles import medians, weighted_percentiles
from starmart.operators.sampling import stratified_sample
from starmart.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    frequent_values,
)
from starmart.operators.trends import monthly_trend
from tests.support import bag, table


def test_quantiles_match_sort_based_reference(either):
    rng = random.Random(0)
    values = [-1e9, -2.5, 0.0, 1e-9, 1.0, 1.001, 1.002, 7.0, 7.0, 1e12]
    rows = [
        (rng.choice([None, 1, 1, 1, 2]), rng.choice(values), rng.randint(1, 4))
        for _ in range(150)
    ]
    rows += [(3, 5.0, 1), (4, 1.0, 1), (4, 900.0, 1)]
    df = table(either, "g INT, v DOUBLE, w INT", rows)
    expected_medians, expected_percentiles = [], []
    for group in {row[0] for row in rows}:
        unweighted = [v for g, v, _ in rows if g == group]
        expected_medians.append((group, len(unweighted), statistics.median(unweighted)))
        weighted = sorted(v for g, v, w in rows if g == group for _ in range(w))
        expected_percentiles.append(
            (
                group,
                len(weighted),
                *(weighted[(len(weighted) * p + 99) // 100 - 1] for p in (10, 50, 100)),
            )
        )

    assert bag(medians(df, ["g"], "v")) == bag(expected_medians)
    assert bag(
        weighted_percentiles(df, ["g"], "v", "w", {"a": 10, "b": 50, "c": 100})
    ) == bag(expected_percentiles)


def test_stratified_sample_depends_only_on_data_and_seed(either):
    rows = (
        [("copies", 0)] * 300
        + [("copies", n) for n in range(1, 301)]
        + [(None, None)] * 11
        + [("one", 1)]
    )
    df = table(either, "stratum STRING, n INT", rows)
    sample = bag(stratified_sample(df, ["stratum"], one_in=10))

    assert sample[None, None, 11, 5.5] == 2 and sample["one", 1, 1, 1.0] == 1
    assert sample.total() == 63 and 18 <= sample["copies", 0, 600, 10.0] <= 42
    # With margin=0 the first pass yields too few candidates, so the threshold must be raised.
    reordered_df = table(either, "stratum STRING, n INT", rows[::-1]).repartition(5)
    assert (
        bag(stratified_sample(reordered_df, ["stratum"], one_in=10, margin=0)) == sample
    )
    assert bag(stratified_sample(df, ["stratum"], one_in=10, seed=1)) != sample


def test_frequent_values_use_inclusive_threshold_and_exclude_nulls(spark):
    df = spark.range(0, 10_000, numPartitions=5).selectExpr(
        """CASE WHEN id % 100 = 0 THEN 'edge' WHEN id % 100 = 1 AND id > 1 THEN 'below'
                WHEN id % 100 > 80 THEN NULL WHEN id % 100 > 70 THEN '' ELSE string(id) END AS v"""
    )
    assert bag(frequent_values(df, {"x": "v"}, 0.01)) == bag(
        [("x", "edge", 100, 10_000), ("x", "", 1000, 10_000)]
    )


def test_merged_sketches_count_distinct_values_across_periods(spark):
    df = table(spark, "month INT, id STRING", [(1, ""), (1, "a"), (2, "a"), (2, "b")])
    monthly_df = df.groupBy("month").agg(distinct_sketch("id").alias("sketch"))
    assert monthly_df.select(distinct_estimate("sketch")).first()[0] == 3


def test_missing_month_does_not_shift_comparison_period(spark):
    months = {
        (2022, 12): 50,
        (2023, 1): 0,
        (2023, 2): 10,
        (2023, 11): 20,
        (2023, 12): 100,
    }
    df = table(
        spark,
        "g INT, day DATE, v BIGINT",
        [(None, dt.date(*m, 9), v) for m, v in months.items()],
    )
    trend_df = monthly_trend(df, ["g"], "day", "v").orderBy("month_start")
    assert [row[-3:] for row in trend_df.collect()] == [
        (None, None, 50),
        (-1.0, None, 0),
        (None, None, 10),
        (None, None, 30),
        (4.0, 1.0, 130),
    ]


def test_forecast_extrapolates_trend_and_seasonality(spark):
    def compute_amount(month: int) -> float:
        return 1000 * 1.01**month * (2 if month % 12 == 0 else 1)

    history = [
        (
            key,
            dt.date(2020 + month // 12, month % 12 + 1, 1),
            share * compute_amount(month),
        )
        for key, share in [("big", 0.9), ("small", 0.1), ("returned", -0.01)]
        for month in range(36)
    ]
    monthly_df = table(
        spark,
        "key STRING, month_start DATE, amount DOUBLE",
        [*history, ("gone", dt.date(1900, 1, 1), 5.0)],
    )
    forecast_df = forecast_months(
        monthly_df.withColumn("ordinary", F.col("amount")),
        "key",
        dt.date(2023, 1, 1),
        2,
    )
    actual = {(key, month.month): value for key, month, value in forecast_df.collect()}
    assert actual["big", 1] == pytest.approx(0.9 * compute_amount(36), rel=0.03)
    assert actual["small", 2] == pytest.approx(0.1 * compute_amount(37), rel=0.03)
    assert actual["returned", 1] == 0 < actual["gone", 1] < 1e-9


@pytest.mark.parametrize(("distinct", "segments"), [(1, 1), (3, 3), (5, 5), (6, 5)])
def test_segment_count_is_capped_by_distinct_points(spark, distinct, segments):
    points = [(0.0, 1.5)] * 200 + [(float(n * n), 1.5) for n in range(distinct)]
    actual = set(
        segment(table(spark, "x DOUBLE, y DOUBLE", points), ["x", "y"], 5).collect()
    )
    assert len(actual) == distinct
    assert {row.segment for row in actual} == set(range(segments))


def test_recommendations_are_limited_to_unseen_items(either):
    user_items = {"all": "abcd", "most": "abc", "one": "a"}
    usage = [
        (user, item, "kind", 1, 1.0)
        for user, items in user_items.items()
        for item in items
    ]
    df = table(
        either,
        "user STRING, item STRING, kind STRING, uses INT, strength DOUBLE",
        usage,
    )
    assert bag(recommend_items(df, 2)) == bag(
        [("most", 1, "d"), ("one", 1, "b"), ("one", 2, "c")]
    )
