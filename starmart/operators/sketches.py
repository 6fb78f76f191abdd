"""Bounded-size sketches for mergeable distinct counts and frequent values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count
from starmart.operators.skew import shuffle_partition_count

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce input partitions, without a shuffle, before a sketch aggregation.

    Every task sends one partial sketch per group to the single task that merges them. Coalescing
    makes the number of partial sketches scale with cluster size rather than data size.
    """
    return df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism, shuffle_partition_count(df)
        )
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate a non-null column into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.xxhash64(column), SKETCH_PRECISION)


def distinct_estimate(sketch_col: str) -> Column:
    """Aggregate sketches by union and return the estimated distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def frequent_values(
    df: DataFrame, columns: Mapping[str, str], min_support: float
) -> DataFrame:
    """Return each non-null string ``value`` whose share of all rows is at least ``min_support``.

    ``columns`` maps a ``label`` to each column to search. The first pass builds a Misra-Gries
    summary of at most ``2 / min_support`` candidates per column, with no false negatives. The
    second counts only those candidates, as ``value_rows`` out of ``total_rows``, so the long tail
    of values is never shuffled.
    """
    frequent_items = (
        coalesce_to_cores(df).freqItems(list(columns.values()), min_support / 2).first()
    )
    candidates = df.select(
        *(
            F.when(F.col(column).isin(values), F.col(column)).alias(label)
            for (label, column), values in zip(columns.items(), frequent_items)
        )
    )
    return (
        candidates.unpivot([], list(columns), "label", "value")
        .dropna()
        .groupBy("label", "value")
        .agg(row_count("value_rows"))
        .withColumn("total_rows", df.select(F.count("*")).scalar())
        .where(f"value_rows >= total_rows * {min_support:.12f}BD")
    )
