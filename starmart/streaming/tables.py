"""Streaming sinks for star schemas, aggregates, deduplicated appends and SCD Type 2 history."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.history import (
    VALID_TO,
    empty_history,
    changes_to_events,
    revise_history,
)
from starmart.operators.schema import derive_columns
from starmart.operators.skew import join_on
from starmart.plans.star import Star
from starmart.sources.parquet import empty_table
from starmart.sources.store import Store, Table
from starmart.specs import LOAD_NO, ChangeFeed
from starmart.streaming.runner import for_each_batch, publish_stream_batches

# History is partitioned by the period in which a version ended. Open versions go in the last partition.
_PERIOD_PARTITION_SQL = "coalesce(int(floor(unix_date(date({})) / 256)), 2147483647)"


def stream_star_loads(stream: DataFrame, star: Star) -> None:
    """Load each micro-batch of raw rows into the conformed layer, dimensions and fact table.

    Loads must begin in ascending order. A batch may contain several loads, and a load may span
    several batches; see ``Star.deliver``. Without a ``load_no`` column, each batch is one load.
    """

    def load_batch(batch_df: DataFrame, batch_no: int) -> None:
        if LOAD_NO not in batch_df.columns:
            batch_df = batch_df.withColumn(LOAD_NO, F.lit(batch_no + 1))
        star.deliver(batch_df, batch_no)

    for_each_batch(stream, star.store, load_batch)
    if not star.store.current.tables:
        load_batch(empty_table(star.spark, stream.schema), -1)


def stream_totals(
    stream: DataFrame,
    store: Store,
    name: str,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_funcs: Mapping[str, Callable[[str], Column]],
    derived: Mapping[str, str] | None = None,
) -> None:
    """Incrementally maintain an aggregate table that accepts arbitrarily late data.

    ``aggregate_batch`` computes a batch's partial aggregates. ``merge_funcs`` maps each measure to
    the aggregate function that merges it with the stored value; all other columns are grouping
    keys. The table itself holds the state, so no watermark has to drop rows to bound a state
    store. ``derived`` adds columns as SQL expressions over the totals.
    """

    def write_batch(batch_df: DataFrame) -> dict[str, Table]:
        partials = aggregate_batch(batch_df)
        group_keys = [
            column for column in partials.columns if column not in merge_funcs
        ]
        totals = (
            partials.unionByName(
                store.read_or_empty(name, partials.schema).select(*partials.columns)
            )
            .groupBy(*group_keys)
            .agg(
                *(
                    merge_func(column).alias(column)
                    for column, merge_func in merge_funcs.items()
                )
            )
        )
        return {name: store.write(name, derive_columns(totals, derived or {}))}

    publish_stream_batches(stream, store, write_batch)


def stream_appends(
    stream: DataFrame,
    store: Store,
    name: str,
    arrival_time_col: str,
    derived: Mapping[str, str],
    drop_copies: bool = False,
) -> None:
    """Append incoming rows with ``derived`` columns, optionally dropping exact duplicates.

    Deduplication requires the stream to be ordered by ``arrival_time_col``. Duplicates share a
    timestamp, so only rows with the latest timestamp are kept as state between batches. Within a
    batch, duplicates are dropped before the shuffle, which Spark's stateful deduplication cannot do.
    """
    state_name = f"{name}_last_instant"

    def append_all(batch_df: DataFrame) -> dict[str, Table]:
        return {name: store.append(name, derive_columns(batch_df, derived))}

    def append_deduplicated(batch_df: DataFrame) -> dict[str, Table]:
        state = store.read_or_empty(state_name, batch_df.schema)
        new_rows = join_on(
            batch_df.distinct(), state, batch_df.columns, "anti", nulls_match=True
        )
        table = store.append(name, derive_columns(new_rows, derived))
        appended = store.scan(table.newest_part()).select(*batch_df.columns)
        seen = state.unionByName(appended)
        latest = seen.where(
            F.col(arrival_time_col) == seen.select(F.max(arrival_time_col)).scalar()
        )
        return {name: table, state_name: store.write(state_name, latest)}

    publish_stream_batches(
        stream, store, append_deduplicated if drop_copies else append_all
    )


def stream_scd2_history(
    stream: DataFrame, store: Store, name: str, feed: ChangeFeed
) -> None:
    """Maintain an SCD Type 2 table and its change log, applying late changes in event-time order.

    Each batch reads the log only from the batch's earliest change onward, and rewrites only the
    partitions for that change's period and later.
    """
    log_name = f"{name}_changes"
    changed_at = F.col(feed.changed_at)

    def write_batch(batch_df: DataFrame) -> dict[str, Table]:
        change_log = store.append(log_name, batch_df.sortWithinPartitions(changed_at))
        changes = store.scan(change_log.newest_part())
        min_expr = f"min(`{feed.changed_at}`)"
        since, period = changes.selectExpr(
            f"string({min_expr})", _PERIOD_PARTITION_SQL.format(min_expr)
        ).first()
        is_recent = changed_at >= F.lit(since).cast(
            changes.schema[feed.changed_at].dataType
        )

        empty = Table(
            empty_history(changes_to_events(changes, feed)).schema.toDDL(), {}
        )
        existing = store.current.tables.get(name, empty)
        unaffected = existing.only(p for p in existing.folders if p < period)
        affected_df = store.scan(
            existing.only(existing.folders.keys() - unaffected.folders.keys())
        )
        revised = revise_history(
            affected_df, store.scan(change_log).where(is_recent), changes, feed
        )
        written = store.write_partitions(
            name, revised, _PERIOD_PARTITION_SQL.format(VALID_TO)
        )
        return {log_name: change_log, name: written.over(unaffected)}

    publish_stream_batches(stream, store, write_batch)
