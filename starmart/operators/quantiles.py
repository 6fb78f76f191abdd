"""Exact order statistics for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ordering import ordered_groups
from starmart.operators.skew import lookup
from starmart.workspace import materialize

TOTAL_WEIGHT_COLUMN = "total_weight"
# Log-scale buckets are 0.5% wide, so 300,000 buckets cover all finite doubles.
BUCKETS_PER_LOG = 200


def values_at_cumulative_weights(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    weight: Column,
    targets: Mapping[str, str],
) -> DataFrame:
    """Return the smallest value whose cumulative weight reaches each target, per group.

    Each target is a SQL expression over the group's ``total_weight``, which is also returned.
    Values must be finite; weights and targets must be positive.

    Spark's exact percentile holds all of a group's values in one task. Instead, a histogram
    locates the bucket containing each target, and only the values in those buckets are sorted.
    """
    bucket = F.expr(
        f"floor(sign(`{value}`) * log1p(abs(`{value}`)) * {BUCKETS_PER_LOG})"
    )
    bucketed = df.withColumns({"_bucket": bucket, "_weight": weight})
    keys = [*by, "_bucket"]

    window = Window.partitionBy(*by)
    contains_target = [
        f"(_below < {sql} AND {sql} <= _below + _size)" for sql in targets.values()
    ]
    target_buckets = materialize(
        bucketed.groupBy(*keys)
        .agg(F.sum("_weight").alias("_size"))
        .withColumn(TOTAL_WEIGHT_COLUMN, F.sum("_size").over(window))
        .withColumn(
            "_below", F.sum("_size").over(window.orderBy("_bucket")) - F.col("_size")
        )
        .where(" OR ".join(contains_target))
    )
    candidates = materialize(
        lookup(bucketed, target_buckets, keys, "inner", nulls_match=True)
        .groupBy(*keys, TOTAL_WEIGHT_COLUMN, "_below", value)
        .agg(F.sum("_weight").alias("_weight"))
    )
    cumulative = ordered_groups(candidates, keys, [value]).with_sums(
        running={"_within": "_weight"}
    )
    quantile_aggs = [
        F.expr(f"min(`{value}`) FILTER (WHERE _below + _within >= {sql})").alias(name)
        for name, sql in targets.items()
    ]
    return cumulative.rows.groupBy(*by, TOTAL_WEIGHT_COLUMN).agg(*quantile_aggs)


def weighted_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    weight: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return the smallest values covering at least the given percentages of each group's weight."""
    targets = {
        name: f"{TOTAL_WEIGHT_COLUMN} * 0.01BD * {percent}"
        for name, percent in percents.items()
    }
    return values_at_cumulative_weights(df, by, value, F.col(weight), targets)


def medians(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return each group's ``row_count`` and exact ``median``, interpolated for even counts."""
    middle_ranks = {
        "_lower": f"({TOTAL_WEIGHT_COLUMN} + 1) div 2",
        "_upper": f"{TOTAL_WEIGHT_COLUMN} div 2 + 1",
    }
    return values_at_cumulative_weights(
        df, by, value, F.lit(1), middle_ranks
    ).selectExpr(
        *by, f"{TOTAL_WEIGHT_COLUMN} AS row_count", "(_lower + _upper) / 2 AS median"
    )
