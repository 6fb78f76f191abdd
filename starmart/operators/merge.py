"""Unions, upserts and deduplication. All key comparisons are null-safe."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count
from starmart.operators.key_filters import split_by_keys
from starmart.operators.schema import align_to_batch
from starmart.operators.skew import lookup


class DuplicateKeyError(ValueError):
    """Raised when duplicate keys in the source make a merge ambiguous."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if two rows share a key."""
    duplicate = rows.groupBy(*keys).agg(row_count("_rows")).where("_rows > 1").first()
    if duplicate:
        key = {name: duplicate[name] for name in keys}
        raise DuplicateKeyError(f"{duplicate['_rows']} rows have the key {key}")


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], *, evolve: bool = False
) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing all target rows with a matching key.

    The source must have unique keys and match the target schema, although ``evolve`` allows it to
    add columns and widen types. Both inputs are read more than once, so they should be
    materialized or cheap to recompute. Only target rows that may match are shuffled.
    """
    aligned = align_to_batch(target, source.schema, evolve)
    require_unique(source, keys)
    candidates, unaffected = split_by_keys(aligned, source, keys)
    unmatched = lookup(
        candidates, source.select(*keys), keys, "left_anti", nulls_match=True
    )
    return unaffected.unionByName(unmatched).unionByName(source)


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. Unlike a window, the aggregation reduces hot keys before the
    shuffle.
    """
    tiebreakers = [name for name in rows.columns if name not in (*keys, *order_by)]
    sort_by = [name for name in order_by if name not in keys] + tiebreakers
    if not sort_by:
        return rows.distinct()
    latest = _group_for_sort_aggregate(rows, keys).agg(
        F.max(F.struct(*sort_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*rows.columns)


def deduplicate_by_first_arrival(
    rows: DataFrame, arrival_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on all but ``arrival_cols``, keeping the earliest row with a ``copies`` count."""
    content_cols = [name for name in rows.columns if name not in arrival_cols]
    earliest = _group_for_sort_aggregate(rows, content_cols).agg(
        F.min(F.struct(*arrival_cols)).alias("_first"), row_count("copies")
    )
    return earliest.select(*content_cols, "_first.*", "copies").select(
        *rows.columns, "copies"
    )


def _group_for_sort_aggregate(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group rows for an aggregation over structs, which Spark runs as a sort aggregate.

    Sorting is fastest when keys differ in their first eight bytes. IDs share a common prefix, so
    a hash is used as the leading grouping key.
    """
    return rows.groupBy(F.xxhash64(*keys), *keys)
