"""Dense surrogate keys that are independent of input order and partitioning."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.workspace import is_tiny, materialize

# monotonically_increasing_id() stores the row's position within its partition in this many low
# bits, and the partition ID in the upper bits.
_POSITION_BITS = 33


def get_max_surrogate_key(dimension: DataFrame, key: str) -> int:
    """Return the maximum surrogate key, or 0 for an empty dimension."""
    max_row = dimension.select(key).dropna().orderBy(F.desc(key)).first()
    return max_row[0] if max_row else 0


def fill_keys(
    df: DataFrame, key: str, order_by: Sequence[str], after: int
) -> DataFrame:
    """Assign keys ``after + 1``, ``after + 2``, ... to rows whose ``key`` is null or missing.

    Keys follow ``order_by``, which must be unique across those rows. Rows are range-partitioned,
    then sorted and numbered within each partition; only partition sizes are collected. The result
    is materialized so that every consumer sees the same keys. Tiny inputs use a single partition.
    """
    if key not in df.columns:
        df = df.withColumn(key, F.lit(None).cast("long"))
    sort_cols = [F.isnotnull(key), *order_by]
    partition_id_sql = f"int(shiftright(_id, {_POSITION_BITS}))"
    if is_tiny(df):
        ordered = df.coalesce(1).sortWithinPartitions(*sort_cols)
        numbered = ordered.withColumn("_id", F.monotonically_increasing_id())
        start_key = after + 1
    else:
        ordered = df.orderBy(*sort_cols)
        numbered = materialize(
            ordered.withColumn("_id", F.monotonically_increasing_id())
        )
        sizes = dict(numbered.groupBy(F.expr(partition_id_sql)).count().collect())
        preceding_sizes = (
            sizes.get(partition, 0) for partition in range(max(sizes, default=0))
        )
        offsets = ", ".join(
            f"{start}L" for start in accumulate(preceding_sizes, initial=after + 1)
        )
        start_key = f"array({offsets})[{partition_id_sql}]"
    new_key = F.expr(f"{start_key} + (_id & {(1 << _POSITION_BITS) - 1}L)")
    return numbered.withColumn(key, F.coalesce(key, new_key)).drop("_id")
