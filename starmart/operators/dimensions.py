"""Slowly changing dimensions (SCD): extract members from a batch and upsert them."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.history import (
    DELETED,
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    empty_history,
    extend_history,
    split_late_changes,
)
from starmart.operators.keys import fill_keys, get_max_surrogate_key
from starmart.operators.merge import get_latest_rows
from starmart.operators.schema import derive_columns
from starmart.operators.skew import join_on
from starmart.specs import LOAD_NO, Batch, Dimension
from starmart.workspace import is_tiny, materialize

CHANGE_TYPE = "change_type"
INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"


def batch_members(
    batch_df: DataFrame, dimension: Dimension, *group_cols: str
) -> DataFrame:
    """Deduplicate a batch to one row per non-null natural key, keeping the latest attributes.

    If ``group_cols`` are given, deduplicate separately within each group.
    """
    key = dimension.natural_key
    attributes = dimension.attributes
    valid_df = batch_df.where(F.isnotnull(key))
    if dimension.describe:
        return dimension.describe(valid_df)
    order_cols = dimension.recency if attributes else ()
    columns = dict.fromkeys([*group_cols, key, *order_cols, *attributes])
    latest_df = get_latest_rows(
        valid_df.select(*columns), [*group_cols, key], order_cols
    )
    return latest_df.select(*group_cols, key, *attributes)


def build_key_map(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each natural key to its current surrogate key, using the smallest if it has several."""
    current_df = dim_df.where(IS_CURRENT) if dimension.keep_history else dim_df
    if is_tiny(current_df):
        # Coalesce to one partition so the aggregation needs no shuffle.
        current_df = current_df.coalesce(1)
    return (
        current_df.where(F.isnotnull(dimension.natural_key))
        .groupBy(dimension.natural_key)
        .agg(F.min(dimension.surrogate_key).alias(dimension.surrogate_key))
    )


def deduplicate_members(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep the row with the smallest surrogate key for each non-null natural key."""
    return (
        dim_df.where(F.isnotnull(dimension.natural_key))
        .groupBy(dimension.natural_key)
        .agg(
            F.min_by(F.struct(*dim_df.columns), dimension.surrogate_key).alias("_first")
        )
        .select("_first.*")
    )


def new_members(
    batch_df: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the batch's distinct non-null natural keys that are not yet in the dimension."""
    key = dimension.natural_key
    return (
        batch_df.select(key)
        .dropna()
        .distinct()
        .join(dim_df.select(key).distinct(), key, "anti")
    )


def detect_changes(
    members: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Label each member as an insert, an update or unchanged against a Type 1 dimension.

    Existing members also get their surrogate key, and their stored attributes in ``old``.
    """
    attributes = F.struct(*dimension.attributes)
    target = deduplicate_members(dim_df, dimension).select(
        dimension.natural_key, dimension.surrogate_key, attributes.alias("old")
    )
    change_type = (
        F.when(F.isnull(dimension.surrogate_key), INSERT)
        .when(attributes == F.col("old"), UNCHANGED)
        .otherwise(UPDATE)
    )
    return members.join(target, dimension.natural_key, "left").withColumn(
        CHANGE_TYPE, change_type
    )


def merge_dimension(
    dim_df: DataFrame | None, batch: Batch, dimension: Dimension, max_reserved: int = 0
) -> DataFrame:
    """Upsert a batch into a dimension; ``dim_df`` is None on the initial load.

    Rows are never deleted and existing keys never change. New members and new Type 2 versions get
    surrogate keys above all existing keys and ``max_reserved``, in natural key order. Newly
    declared attributes start as null. The merge is idempotent.
    """
    if batch.several_loads:
        dimension = replace(dimension, recency=(LOAD_NO, *dimension.recency))
    members = batch_members(batch.rows, dimension)
    if dim_df is not None:
        new_fields = [
            field for field in members.schema if field.name not in dim_df.columns
        ]
        null_cols = {
            field.name: F.lit(None).cast(field.dataType) for field in new_fields
        }
        dim_df = dim_df.drop(*dimension.derived).withColumns(null_cols)
        max_reserved = max(
            max_reserved, get_max_surrogate_key(dim_df, dimension.surrogate_key)
        )
    if dimension.keep_history:
        merged_df = _add_versions(
            dim_df, members, dimension, max_reserved, batch.load_no
        )
    else:
        merged_df = _overwrite_members(dim_df, members, dimension, max_reserved)
    return derive_columns(merged_df, dimension.derived)


def _overwrite_members(
    dim_df: DataFrame | None, members: DataFrame, dimension: Dimension, last_key: int
) -> DataFrame:
    key = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    members = materialize(members)
    if dim_df is None:
        return fill_keys(members, surrogate_key, [key], after=last_key)

    new_df = members.join(dim_df.select(key), key, "left_anti")
    inserts = fill_keys(new_df, surrogate_key, [key], after=last_key)
    if dimension.attributes:
        updates = members.select(key, F.struct(*dimension.attributes).alias("_latest"))
        combine = dimension.combine or (lambda _, new_value: new_value)
        updated_cols = {
            name: F.when(F.isnull("_latest"), F.col(name)).otherwise(
                combine(F.col(name), F.col("_latest")[name])
            )
            for name in dimension.attributes
        }
        dim_df = (
            dim_df.join(updates, key, "left").withColumns(updated_cols).drop("_latest")
        )
    return inserts.unionByName(dim_df)


def _add_versions(
    dim_df: DataFrame | None,
    members: DataFrame,
    dimension: Dimension,
    last_key: int,
    load_no: int,
) -> DataFrame:
    key = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    members = materialize(members)
    events = members.withColumns({VALID_FROM: F.lit(load_no), DELETED: F.lit(False)})
    if dim_df is None:
        inserts = fill_keys(events.drop(DELETED), surrogate_key, [key], after=last_key)
        initial_versions = inserts.withColumns(
            {VALID_TO: F.lit(None), IS_CURRENT: F.lit(True)}
        )
        return empty_history(events, surrogate_key).unionByName(initial_versions)

    changed_keys = materialize(_find_changed_member_keys(dim_df, members, dimension))
    affected, unchanged = (
        join_on(dim_df, changed_keys, [key], how, nulls_match=True)
        for how in ("semi", "anti")
    )
    on_time, _ = split_late_changes(
        join_on(events, changed_keys, [key], "semi"), affected, key, VALID_FROM
    )
    extended = extend_history(
        affected, on_time, key, dimension.attributes, surrogate_key, last_key
    )
    return unchanged.unionByName(extended)


def _find_changed_member_keys(
    dim_df: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the natural keys of members, except those with a single, unchanged current version."""
    key = dimension.natural_key
    state = F.struct(*dimension.attributes).alias("_state")
    current_df = dim_df.where(IS_CURRENT).select(key, state, F.lit(1).alias("_open"))
    is_unchanged = (F.sum("_open") == 1) & (F.min("_state") == F.max("_state"))
    return (
        current_df.unionByName(members.select(key, state, F.lit(0).alias("_open")))
        .groupBy(key)
        .agg(is_unchanged.alias("_goes_on"))
        .where("NOT _goes_on")
        .select(key)
    )
