"""Skew-aware joins and row replication that spread hot keys across tasks."""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.workspace import (
    UNKNOWN_BYTES,
    has_deterministic_order,
    input_bytes,
    is_small,
)

SALT_COLUMN = "_salt"
# Salt values hash to arbitrary tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 8
# Any key beyond this limit accounts for under 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1000
SAMPLE_BYTES = 16 << 20
DEFAULT_SAMPLE_FRACTION = 0.01
COPIES_PER_BLOCK = 10_000


def shuffle_partition_count(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Salt:
    """SQL for an extra join key that spreads hot keys across tasks and is 0 for other keys.

    Attributes:
        for_rows: Assigns each row with a hot key one of that key's salt values.
        for_table: Replicates the matching lookup row once per salt value.
    """

    for_rows: str
    for_table: str

    def add(self, rows: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add the ``_salt`` column to both sides of the join."""
        salted_rows = rows.withColumn(SALT_COLUMN, F.expr(self.for_rows))
        return salted_rows, table.withColumn(SALT_COLUMN, F.expr(self.for_table))


def find_salts(
    rows: DataFrame,
    keys: Mapping[str, Sequence[str]],
    sample_from: DataFrame | None = None,
) -> dict[str, Salt]:
    """Return a salt for each named join key that has hot values in ``rows``.

    A value, including null, is hot if it alone would fill over half an average shuffle partition.
    All keys are checked in one sample, which affects only partitioning and never the result.
    """
    column_types = dict(rows.dtypes)
    # Cast the key to its type in `rows` so that both sides of the join produce the same hash.
    hash_exprs = {
        name: "xxhash64({})".format(
            ", ".join(f"try_cast(`{c}` AS {column_types[c]})" for c in columns)
        )
        for name, columns in keys.items()
    }
    hot_keys = (
        _salt_counts(rows if sample_from is None else sample_from, hash_exprs)
        if keys
        else {}
    )
    # Derive the salt from the row's position. Unlike a content hash, this separates duplicate rows;
    # unlike a random number, it is stable across task retries. After a shuffle, only the partition
    # ID is deterministic, not the row order within the partition.
    position_func = (
        "monotonically_increasing_id"
        if hot_keys and has_deterministic_order(rows)
        else "spark_partition_id"
    )
    salts = {}
    for name, salt_counts in hot_keys.items():
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
        )
        count_sql = f"if({hash_exprs[name]} IN ({hash_literals}), map({map_entries})[{hash_exprs[name]}], 1)"
        salts[name] = Salt(
            f"pmod(hash({position_func}()), {count_sql})",
            f"explode(sequence(0, {count_sql} - 1))",
        )
    return salts


def find_salt(
    rows: DataFrame, keys: Sequence[str], sample_from: DataFrame | None = None
) -> Salt | None:
    """Return the salt for a single join key, or None if it has no hot values."""
    return find_salts(rows, {"key": keys}, sample_from).get("key")


def _sample_fraction(rows: DataFrame) -> float:
    size_bytes = max(input_bytes(rows), SAMPLE_BYTES)
    return (
        DEFAULT_SAMPLE_FRACTION
        if size_bytes >= UNKNOWN_BYTES
        else SAMPLE_BYTES / size_bytes
    )


def _salt_counts(
    rows: DataFrame, hash_exprs: Mapping[str, str]
) -> dict[str, dict[int, int]]:
    """For each key, map the hashes of its hot values to salt counts proportional to frequency."""
    num_partitions = shuffle_partition_count(rows)
    stack_args = ", ".join(f"'{name}', {sql}" for name, sql in hash_exprs.items())
    top_counts = (
        rows.sample(_sample_fraction(rows), seed=0)
        .selectExpr(f"stack({len(hash_exprs)}, {stack_args}) AS (name, hash)")
        .groupBy("name", "hash")
        .agg(F.count("*").alias("size"))
        .groupingSets([["name", "hash"], ["name"]], "name", "hash")
        .agg(F.sum("size").alias("size"))
        .orderBy(F.desc("size"))
        .limit(min(2 * num_partitions, MAX_HOT_KEYS) * len(hash_exprs))
        .collect()
    )
    salt_counts = defaultdict(dict)
    for name, key_hash, num_rows in top_counts:
        # The first row is a per-key subtotal, which equals the total sample size.
        partitions_filled = num_partitions * num_rows / top_counts[0]["size"]
        if key_hash is not None and num_rows > 1 and partitions_filled > 0.5:
            salt_counts[name][key_hash] = math.ceil(partitions_filled * SALTS_PER_TASK)
    return salt_counts


def needs_shuffle(rows: DataFrame, table: DataFrame) -> bool:
    """Return whether both sides of a join are large, so that a hot key could overload a task."""
    return not is_small(table) and not is_small(rows)


def join_on(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, optionally null-safe, preserving the column order of ``rows``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with one row per key.

    A small table is left for Spark to broadcast. A large one is shuffled, with hot keys salted.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        sample_from: A DataFrame with the same keys as ``rows`` that is cheaper to scan.
    """
    if needs_shuffle(rows, table) and (salt := find_salt(rows, keys, sample_from)):
        joined = join_on(
            *salt.add(rows, table), [*keys, SALT_COLUMN], how, nulls_match=nulls_match
        )
        return joined.drop(SALT_COLUMN)
    return join_on(rows, table, keys, how, nulls_match=nulls_match)


def find_lookup_salts(
    rows: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, Salt]:
    """Return the salts needed to join ``rows`` to ``tables``, which is keyed by join column."""
    shuffle_keys = {
        key: [key] for key, table in tables.items() if needs_shuffle(rows, table)
    }
    return find_salts(rows, shuffle_keys)


def lookup_each(
    rows: DataFrame, tables: Mapping[str, DataFrame], broadcast: Collection[str] = ()
) -> DataFrame:
    """Run a left ``lookup`` against each table in ``tables``, which is keyed by join column.

    Tables listed in ``broadcast`` are broadcast regardless of Spark's size estimate.
    """
    salts = find_lookup_salts(
        rows, {key: df for key, df in tables.items() if key not in broadcast}
    )
    joined = rows.withColumns(
        {f"{SALT_COLUMN}_{key}": F.expr(s.for_rows) for key, s in salts.items()}
    )
    for key, table in tables.items():
        if key in salts:
            salt_col = f"{SALT_COLUMN}_{key}"
            salted_table = table.withColumn(salt_col, F.expr(salts[key].for_table))
            joined = join_on(joined, salted_table, [key, salt_col]).drop(salt_col)
        else:
            joined = join_on(
                joined, F.broadcast(table) if key in broadcast else table, [key]
            )
    return joined


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, treating null keys as equal.

    A window would move each group into a single task. This scans ``rows`` twice instead, so the
    input should be materialized or cheap to recompute.
    """
    aggregated = rows.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup(rows, aggregated, by, nulls_match=True)


def repeat_rows(rows: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row ``num_copies`` times (at least once), numbered from 1 in ``index_col``.

    Rows with very high copy counts are first split into blocks and repartitioned across the cluster.
    """
    with_counts = rows.withColumn("_last", num_copies.cast("long"))
    single_block = with_counts.where(f"_last <= {COPIES_PER_BLOCK}").selectExpr(
        "*", "1L AS _first"
    )
    multi_block = (
        with_counts.where(f"_last > {COPIES_PER_BLOCK}")
        .selectExpr("*", f"explode(sequence(1L, _last, {COPIES_PER_BLOCK}L)) AS _first")
        .repartition(shuffle_partition_count(rows), *rows.columns, "_first")
    )
    copy_index = F.expr(
        f"explode(sequence(_first, least(_first + {COPIES_PER_BLOCK - 1}, _last)))"
    )
    return single_block.unionByName(multi_block).select(
        *rows.columns, copy_index.alias(index_col)
    )
