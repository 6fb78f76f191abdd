"""Rollup and cube aggregations."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import sums, sums_or_zero
from starmart.operators.merge import union_all
from starmart.operators.skew import lookup, shuffle_partition_count
from starmart.workspace import UNKNOWN_BYTES, input_bytes, prepare_for_reuse

# On-disk bytes, counted once per grouping set. A hash table needs over ten times as much memory.
COPIED_BYTES_PER_TASK = 8 << 20


def rollup_with_subtotals(
    rows: DataFrame, levels: Sequence[str], aggregates: Sequence[Column], share_col: str
) -> DataFrame:
    """Aggregate at every ``depth`` of a hierarchy, where 0 is the grand total.

    Levels below a row's depth are null; use ``depth`` to distinguish them from nulls in the data.
    ``parent_share`` is the aggregate ``share_col`` divided by its value in the parent group.
    """
    depth = len(levels) - F.bit_count(F.grouping_id())
    rollup_df = prepare_for_reuse(
        rows.rollup(*levels).agg(depth.alias("depth"), *aggregates)
    )

    path_cols = {f"_path_{level}": level for level in levels[:-1]}
    parents = rollup_df.where(F.col("depth") < len(levels)).select(
        (F.col("depth") + 1).alias("depth"),
        *(F.col(level).alias(name) for name, level in path_cols.items()),
        F.col(share_col).alias("_parent_amount"),
    )
    children = rollup_df.withColumns(
        {
            name: F.when(F.col("depth") > position, F.col(level))
            for position, (name, level) in enumerate(path_cols.items(), start=1)
        }
    )
    return lookup(children, parents, ["depth", *path_cols], nulls_match=True).select(
        "depth",
        *(name for name in rollup_df.columns if name != "depth"),
        F.try_divide(share_col, "_parent_amount").alias("parent_share"),
    )


def cube_with_distinct_counts(
    rows: DataFrame,
    flags: Mapping[str, str],
    measures: Sequence[str],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Compute sums and exact distinct counts for every grouping set of the given attributes.

    Args:
        flags: Maps each attribute to the output column indicating whether it is grouped by.
        distinct: Maps each output column to the column whose distinct non-null values it counts.

    The built-in cube expands every input row per grouping set, and again per distinct count,
    before the shuffle. This version rolls sums up from the finest grain. For distinct counts it
    repartitions by the counted column first, so the expanded rows are deduplicated without another
    shuffle. The partition count scales with the input to keep the expanded size per task constant.
    ``rows`` is scanned once for the sums and once for each distinct count.
    """
    attributes = list(flags)
    group_cols = [*flags.values(), *flags]
    num_tasks = shuffle_partition_count(rows)
    if (size_bytes := input_bytes(rows)) < UNKNOWN_BYTES:
        required = 1 + size_bytes * 2 ** len(attributes) // COPIED_BYTES_PER_TASK
        num_tasks = max(
            required, min(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        )

    def expand_grouping_sets(df: DataFrame, *passthrough_cols: str) -> DataFrame:
        grouping_sets = []
        for mask in product((True, False), repeat=len(attributes)):
            flag_exprs = [
                f"{flag} AS `{flags[a]}`" for a, flag in zip(attributes, mask)
            ]
            key_exprs = [
                f"if({flag}, `{a}`, NULL) AS `{a}`" for a, flag in zip(attributes, mask)
            ]
            grouping_sets.append(f"struct({', '.join(flag_exprs + key_exprs)})")
        return df.selectExpr(
            f"inline(array({', '.join(grouping_sets)}))", *passthrough_cols
        )

    def build_partial_counts(name: str, column: str) -> DataFrame:
        distinct_df = (
            rows.where(F.isnotnull(column)).select(*attributes, column).distinct()
        )
        expanded_df = expand_grouping_sets(
            distinct_df.repartition(num_tasks, column), column
        )
        return expanded_df.distinct().selectExpr(*group_cols, f"1L AS `{name}`")

    totals = rows.groupBy(*attributes).agg(*sums(*measures))
    partial_aggregates = [
        expand_grouping_sets(totals, *measures),
        *(build_partial_counts(name, column) for name, column in distinct.items()),
    ]
    grouped = union_all(partial_aggregates).groupBy(*group_cols)
    return grouped.agg(*sums(*measures), *sums_or_zero(*distinct))
