"""Individual load steps, each run against the stored star with all raw sales as one batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count
from starmart.operators.dimensions import (
    CHANGE_TYPE,
    INSERT,
    UPDATE,
    batch_members,
    detect_changes,
    new_members,
)
from starmart.operators.keys import fill_keys, get_max_surrogate_key
from starmart.operators.merge import union_all
from starmart.operators.schema import derive_columns
from starmart.plans.star import Star
from starmart.sales.data import raw_sales, read_stored_star
from starmart.sales.model import (
    BRANCH,
    CALENDAR,
    DATE,
    DEALER,
    ID_COLUMNS,
    MEASURES,
    MODEL,
    SALES_STAR,
    UNIT_PRICE,
)
from starmart.sources.catalog import curated
from starmart.specs import Dimension
from starmart.workspace import run_in_parallel


def _load_dimension(
    spark: SparkSession,
    data_dir: str,
    dimension: Dimension,
    location: str | None,
    prefix: str | None,
) -> DataFrame:
    """Load one dimension; ``stored_key`` is the pre-load surrogate key, or null for new rows."""
    existing = read_stored_star(spark, data_dir).members(dimension)
    star = Star(spark, SALES_STAR, location, prefix)
    star.adopt({dimension.table: existing})
    star.load_conformed(raw_sales(spark, data_dir))
    star.load_dimensions(dimension)

    key = dimension.surrogate_key
    return (
        star.layers.table(curated(dimension.table))
        .join(existing.select(key, F.col(key).alias("stored_key")), key, "left")
        .select(*dimension.columns, key, "stored_key")
    )


def dim_branch_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Upsert the branch dimension (SCD Type 1), preserving surrogate keys and updating names."""
    return _load_dimension(spark, data_dir, BRANCH, location, prefix)


def dim_dealer_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Upsert the dealer dimension (SCD Type 1), preserving surrogate keys and updating names."""
    return _load_dimension(spark, data_dir, DEALER, location, prefix)


def dim_model_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Load models and their families, assigning surrogate keys only to new models."""
    return _load_dimension(spark, data_dir, MODEL, location, prefix)


def dim_date_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Load the opaque date IDs, assigning surrogate keys only to new IDs."""
    return _load_dimension(spark, data_dir, DATE, location, prefix)


def calendar_dimension_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Load a date dimension, deriving each ID's calendar attributes from its latest valid date."""
    star = Star(spark, SALES_STAR.with_dimension(CALENDAR), location, prefix)
    star.load_conformed(raw_sales(spark, data_dir))
    star.load_dimensions(CALENDAR)
    return star.layers.table(curated(CALENDAR.table)).select(
        "date_id", *CALENDAR.derived, CALENDAR.surrogate_key
    )


def fact_sales_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Load the dimensions, then upsert the sales into the stored fact table.

    Measures are overwritten, not summed. Returns every fact with its surrogate and natural keys.
    """
    star = Star(spark, SALES_STAR, location, prefix)
    star.adopt(read_stored_star(spark, data_dir).tables)
    star.load_as_one(raw_sales(spark, data_dir))
    facts = star.registered().widen()
    return facts.select(*MEASURES, *UNIT_PRICE, *SALES_STAR.surrogate_keys, *ID_COLUMNS)


def detect_branch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming branch as insert, update or unchanged, with its old and new names."""
    incoming = batch_members(raw_sales(spark, data_dir), BRANCH)
    changes = detect_changes(
        incoming, read_stored_star(spark, data_dir).members(BRANCH), BRANCH
    )
    return changes.selectExpr(
        "branch_id",
        CHANGE_TYPE,
        "dim_branch_key",
        "old.branch_name AS old_name",
        "branch_name AS new_name",
    )


def dimension_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the dimension loads to catch a bad feed before its IDs get permanent surrogate keys.

    Returns each dimension's distinct, existing, updated and new member counts for the batch,
    and its next surrogate key. Nothing is written.
    """
    sales = raw_sales(spark, data_dir)
    star = read_stored_star(spark, data_dir)

    def preview_dimension(dimension: Dimension) -> DataFrame:
        existing = star.members(dimension)
        change_type = F.col(CHANGE_TYPE)
        next_key = existing.selectExpr(
            f"greatest(max({dimension.surrogate_key}), 0) + 1"
        )
        counts = detect_changes(
            batch_members(sales, dimension), existing, dimension
        ).agg(
            F.lit(dimension.name).alias("dimension"),
            row_count("batch_members"),
            F.count_if(change_type != INSERT).alias("known_members"),
            F.count_if(change_type == UPDATE).alias("renamed_members"),
            F.count_if(change_type == INSERT).alias("new_members"),
        )
        return counts.withColumn("next_key", next_key.scalar())

    return union_all(map(preview_dimension, SALES_STAR.dimensions))


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential keys to new members in natural key order, after the dimension's max key."""
    sales = raw_sales(spark, data_dir)
    star = read_stored_star(spark, data_dir)

    def assign_keys(dimension: Dimension) -> DataFrame:
        existing = star.members(dimension)
        new_ids = new_members(sales, existing, dimension).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.natural_key).alias("natural_id"),
        )
        max_key = get_max_surrogate_key(existing, dimension.surrogate_key)
        return fill_keys(new_ids, "surrogate_key", ["natural_id"], after=max_key)

    keyed = run_in_parallel(
        spark, {d.name: partial(assign_keys, d) for d in SALES_STAR.dimensions}
    )
    return union_all(keyed.values())


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each sale's four surrogate keys in the stored dimensions; unmatched keys are null."""
    sales = derive_columns(
        raw_sales(spark, data_dir).select(*ID_COLUMNS, *MEASURES), UNIT_PRICE
    )
    return read_stored_star(spark, data_dir).resolve_keys(sales)
