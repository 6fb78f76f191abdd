"""Ranking, top-N selection and cumulative shares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count
from starmart.operators.ordering import ordered_groups
from starmart.operators.skew import lookup


def top_n_per_group(
    df: DataFrame, by: Sequence[str], measure: str, ties: str, n: int, rank: str
) -> DataFrame:
    """Return the top ``n`` rows per group by ``measure``, with their row number in ``rank``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    window = Window.partitionBy(*by).orderBy(F.desc(measure), ties)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= n)


def with_rank(df: DataFrame, by: Sequence[str], measure: str, rank: str) -> DataFrame:
    """Rank rows within each group by descending ``measure``; ties share a rank and leave gaps.

    Ranks are computed over distinct values, so a very frequent value is reduced to one row.
    ``df`` is read twice.
    """
    value_counts = df.groupBy(*by, measure).agg(row_count("_rows"))
    ranks = (
        ordered_groups(value_counts, by, [F.desc(measure)])
        .with_sums(running={"_reached": "_rows"})
        .rows.selectExpr(*by, measure, f"_reached - _rows + 1 AS `{rank}`")
    )
    return lookup(df, ranks, [*by, measure], nulls_match=True)


def with_cumulative_share(df: DataFrame, measure: str, ties: str) -> DataFrame:
    """Compute the cumulative share of a positive measure over the whole table, largest first.

    Adds ``position``, ``running_total`` and ``running_share`` (its fraction of the grand total).
    """
    return (
        ordered_groups(df, [], [F.desc(measure), ties])
        .with_sums(
            {"position": F.lit(1), "running_total": measure}, whole={"_total": measure}
        )
        .rows.withColumn("running_share", F.try_divide("running_total", "_total"))
        .drop("_total")
    )
