"""SCD Type 2 history: one version for each period in which a member's attributes are unchanged.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for
the current version. Versions are built from *events*: one row per member and effective time, with
the key, the attributes, the effective time as ``valid_from`` and a ``deleted`` flag.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import ceil_to_date
from starmart.operators.keys import fill_keys
from starmart.operators.merge import get_latest_rows
from starmart.operators.ordering import ordered_groups
from starmart.operators.skew import SALT_COLUMN, find_salt, lookup
from starmart.specs import ChangeFeed
from starmart.workspace import is_tiny, prepare_for_reuse

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_CURRENT = "is_current"
DELETED = "deleted"


def get_latest_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return each member's latest change by effective time, which may be a delete."""
    return get_latest_rows(changes, [feed.key], [feed.changed_at, feed.sequence])


def get_current_members(latest_changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Filter the output of ``get_latest_changes`` to members that are not deleted."""
    active_df = latest_changes.where(~F.expr(feed.is_delete))
    return active_df.select(feed.key, *feed.attributes, feed.changed_at, feed.sequence)


def changes_to_events(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Convert a change feed to events, keeping the last change per member and effective time."""
    events = changes.select(
        feed.key,
        *feed.attributes,
        F.col(feed.changed_at).alias(VALID_FROM),
        F.expr(feed.is_delete).alias(DELETED),
        feed.sequence,
    )
    return get_latest_rows(events, [feed.key, VALID_FROM], [feed.sequence]).drop(
        feed.sequence
    )


def build_versions(events: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Build versions from events; extra columns pass through to the version their event opens.

    No-op events are ignored, and a delete closes a version without opening a new one.
    """
    state = F.struct(DELETED, *attributes)
    return (
        ordered_groups(events, [key], [VALID_FROM])
        .with_previous("_state_before", state)
        .where(~state.eqNullSafe(F.col("_state_before")))
        .with_next(VALID_TO, VALID_FROM)
        .rows.where(f"NOT {DELETED}")
        .withColumn(IS_CURRENT, F.isnull(VALID_TO))
        .drop("_state_before", DELETED)
    )


def empty_history(events: DataFrame, surrogate_key: str | None = None) -> DataFrame:
    """Return an empty history table with a schema derived from ``events``."""
    return events.limit(0).selectExpr(
        f"* EXCEPT ({VALID_FROM}, {DELETED})",
        *([f"bigint(NULL) AS `{surrogate_key}`"] if surrogate_key else []),
        VALID_FROM,
        f"{VALID_FROM} AS {VALID_TO}",
        f"false AS {IS_CURRENT}",
    )


def split_late_changes(
    changes: DataFrame, history: DataFrame, key: str, changed_at: str
) -> tuple[DataFrame, DataFrame]:
    """Split changes into on-time and late-arriving, using a per-member high-water mark.

    A change is late if it is at or before the latest time recorded in its member's history.
    Late changes include that time as ``settled_until``.
    """
    watermarks = history.groupBy(key).agg(
        F.max(F.coalesce(VALID_TO, VALID_FROM)).alias("settled_until")
    )
    joined_df = lookup(changes, watermarks, [key])
    is_late = F.expr(f"coalesce(`{changed_at}` <= settled_until, false)")
    return joined_df.where(~is_late).drop("settled_until"), joined_df.where(is_late)


def extend_history(
    history: DataFrame,
    events: DataFrame,
    key: str,
    attributes: Sequence[str],
    surrogate_key: str,
    last_key: int,
) -> DataFrame:
    """Apply on-time events to a history, preserving closed versions and existing keys.

    Each current version is replayed as an event with its surrogate key, so ``build_versions``
    decides whether it stays open or is closed. New versions get keys after ``last_key``.
    """
    replayed_events = _versions_to_events(history.where(IS_CURRENT))
    all_events = replayed_events.unionByName(events, allowMissingColumns=True)
    versions = build_versions(all_events, key, attributes)
    keyed_versions = fill_keys(
        versions, surrogate_key, [key, VALID_FROM], after=last_key
    )
    return history.where(f"NOT {IS_CURRENT}").unionByName(keyed_versions)


def revise_history(
    history: DataFrame, change_log: DataFrame, new_df: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Merge new changes, including late-arriving ones, into a history without surrogate keys.

    A change that was a no-op on arrival can take effect once an older change arrives. Each member's
    versions are therefore rebuilt from its earliest new change onward, using the full
    ``change_log``, which must include the changes in ``new_df``.
    """
    cutoff = prepare_for_reuse(
        new_df.groupBy(feed.key).agg(F.min(feed.changed_at).alias("_since"))
    )
    joined_df = lookup(history, cutoff, [feed.key])
    is_unaffected = F.expr(f"_since IS NULL OR coalesce({VALID_TO} < _since, false)")
    base_versions = (
        joined_df.where(~is_unaffected).where(f"{VALID_FROM} < _since").drop("_since")
    )
    changes = lookup(change_log, cutoff, [feed.key], "inner").where(
        f"`{feed.changed_at}` >= _since"
    )

    events = changes_to_events(changes, feed).unionByName(
        _versions_to_events(base_versions)
    )
    rebuilt_versions = build_versions(events, feed.key, feed.attributes)
    return joined_df.where(is_unaffected).drop("_since").unionByName(rebuilt_versions)


def _versions_to_events(versions: DataFrame) -> DataFrame:
    return versions.drop(VALID_TO, IS_CURRENT).withColumn(DELETED, F.lit(False))


def join_as_of_day(
    df: DataFrame, changes: DataFrame, feed: ChangeFeed, date_col: str
) -> DataFrame:
    """As-of join that adds ``version``: the member's attributes at the start of the row's date.

    ``version`` is null if the key or date is null, or the member was unknown or deleted by then.

    A range join would compare every row with every version of its member. Instead, rows and changes
    are unioned and sorted, and the latest change is forward-filled, in a single shuffle. Changes
    are first deduplicated to one per member and day. This bounds their number, so a skewed key's
    changes can be replicated to every salted partition.
    """
    daily = changes.select(
        feed.key,
        ceil_to_date(feed.changed_at).alias(date_col),
        feed.changed_at,
        feed.sequence,
        F.when(~F.expr(feed.is_delete), F.struct(*feed.attributes)).alias("version"),
    ).dropna(subset=[feed.key, date_col])
    states = get_latest_rows(
        daily, [feed.key, date_col], [feed.changed_at, feed.sequence]
    ).select(feed.key, date_col, F.struct("version").alias("_state"))

    input_cols = df.columns
    partition_cols = [feed.key]
    if not is_tiny(df) and (salt := find_salt(df, partition_cols)):
        df, states = salt.add(df, states)
        partition_cols = [feed.key, SALT_COLUMN]
    fill_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.asc_nulls_first(date_col), F.isnull("_state"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(states, allowMissingColumns=True)
        .withColumn("_in_force", F.last("_state", ignorenulls=True).over(fill_window))
        .where("_state IS NULL")
        .select(*input_cols, "_in_force.version")
    )
