"""Apply a change data capture (CDC) feed to stored tables, one load at a time."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.history import (
    IS_CURRENT,
    get_current_members,
    empty_history,
    extend_history,
    changes_to_events,
    get_latest_changes,
    split_late_changes,
)
from starmart.operators.keys import get_max_surrogate_key
from starmart.sources.store import Store, Table
from starmart.specs import LOAD_NO, ChangeFeed
from starmart.workspace import run_in_parallel

LAST_CHANGES = "last_changes"
HISTORY = "history"
LATE_CHANGES = "late_changes"


def load_numbers(df: DataFrame) -> list[int]:
    """Return the distinct load numbers in ``df`` in ascending order."""
    return sorted(load_no for (load_no,) in df.select(LOAD_NO).distinct().collect())


def pending_loads(store: Store, df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield the number and rows of each load above the store's watermark, in ascending order."""
    watermark = store.current.notes.get("mark")
    for load_no in load_numbers(
        df if watermark is None else df.where(F.col(LOAD_NO) > watermark)
    ):
        yield load_no, df.where(F.col(LOAD_NO) == load_no)


def apply_changes(store: Store, changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Merge each pending load into the table of latest changes and return the current members.

    Deletes are kept as tombstones so that an older, late-arriving change cannot restore a member.
    """
    for load_no, batch in pending_loads(store, changes):
        merged = store.read_or_empty(LAST_CHANGES, changes.schema).unionByName(batch)
        store.save({LAST_CHANGES: get_latest_changes(merged, feed)}, mark=load_no)
    return get_current_members(store.read_or_empty(LAST_CHANGES, changes.schema), feed)


def merge_history(
    store: Store, changes: DataFrame, feed: ChangeFeed, surrogate_key: str
) -> DataFrame:
    """Merge each pending load into an SCD Type 2 history table and return the result.

    Closed versions are never rewritten. A change that is not newer than its member's recorded
    history is written to the ``late_changes`` table with the reason.
    """
    history_schema = empty_history(
        changes_to_events(changes, feed), surrogate_key
    ).schema

    def update_history(history: DataFrame, on_time_changes: DataFrame) -> Table:
        events = changes_to_events(on_time_changes, feed)
        max_key = get_max_surrogate_key(history, surrogate_key)
        current_versions = history.where(IS_CURRENT)
        extended = extend_history(
            current_versions, events, feed.key, feed.attributes, surrogate_key, max_key
        )
        return store.replace_tail(HISTORY, extended, settled=~F.col(IS_CURRENT))

    def append_late_changes(late_changes: DataFrame) -> Table:
        reason_sql = "concat('history is settled until ', settled_until) AS reason"
        return store.append(
            LATE_CHANGES, late_changes.selectExpr(*changes.columns, reason_sql)
        )

    for load_no, batch in pending_loads(store, changes):
        history = store.read_or_empty(HISTORY, history_schema)
        on_time_changes, late_changes = split_late_changes(
            batch, history, feed.key, feed.changed_at
        )
        writes = {
            HISTORY: partial(update_history, history, on_time_changes),
            LATE_CHANGES: partial(append_late_changes, late_changes),
        }
        store.publish(run_in_parallel(store.spark, writes), mark=load_no)
    return store.read_or_empty(HISTORY, history_schema)
