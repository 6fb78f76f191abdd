"""Current dealers and their SCD Type 2 history, built from the dealer master's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count, sums
from starmart.operators.history import (
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    join_as_of_day,
    build_versions,
    get_current_members,
    changes_to_events,
    get_latest_changes,
)
from starmart.operators.keys import fill_keys
from starmart.plans.feeds import apply_changes, merge_history
from starmart.sales.data import read_dated_sales, raw_sales, read_table
from starmart.sales.model import DEALER, DEALER_FEED, ID_COLUMNS, MEASURES, sale_date
from starmart.sources.store import Store
from starmart.workspace import prepare_for_reuse


def dealer_changes_apply(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Apply the change feed incrementally, and return each active dealer with its latest change."""
    changes = read_table(spark, data_dir, "dealer_changes")
    return apply_changes(Store(spark, location), changes, DEALER_FEED)


def dealer_history_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and store the SCD Type 2 dealer dimension from the full change feed.

    There is one version for each period with the same name and tier; only deletes leave gaps.
    """
    key = DEALER_FEED.key
    attributes = DEALER_FEED.attributes
    surrogate_key = DEALER.surrogate_key
    events = changes_to_events(
        read_table(spark, data_dir, "dealer_changes"), DEALER_FEED
    )
    versions = build_versions(events, key, attributes)
    keyed_versions = fill_keys(versions, surrogate_key, [key, VALID_FROM], after=0)

    store = Store(spark, location)
    columns = [key, *attributes, surrogate_key, VALID_FROM, VALID_TO, IS_CURRENT]
    store.save({"dealer_history": keyed_versions.select(*columns)})
    return store.read("dealer_history")


def dealer_history_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge each load into the SCD Type 2 dealer dimension, setting aside late-arriving changes."""
    changes = read_table(spark, data_dir, "dealer_changes")
    return merge_history(
        Store(spark, location), changes, DEALER_FEED, DEALER.surrogate_key
    )


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with its dealer's name and tier as of the start of the sale date."""
    sales = raw_sales(spark, data_dir).select(
        *ID_COLUMNS, *MEASURES, sale_date().alias("sale_date")
    )
    changes = read_table(spark, data_dir, "dealer_changes")
    return join_as_of_day(sales, changes, DEALER_FEED, "sale_date").selectExpr(
        *sales.columns,
        "version IS NOT NULL AS has_version",
        "version.dealer_name AS dealer_name_then",
        "version.tier AS tier_then",
    )


def tier_revenue_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly sales by the dealer's tier as of the sale date and by its current tier."""
    by_day = read_dated_sales(spark, data_dir).groupBy(
        "dealer_id", "sale_date", "sale_year"
    )
    daily_totals = prepare_for_reuse(
        by_day.agg(row_count("sale_rows"), *sums(*MEASURES))
    )
    changes = read_table(spark, data_dir, "dealer_changes")
    dealer_totals = (
        join_as_of_day(daily_totals, changes, DEALER_FEED, "sale_date")
        .groupBy("dealer_id", "sale_year", F.col("version.tier").alias("tier_then"))
        .agg(*sums("sale_rows", *MEASURES))
    )
    current_dealers = get_current_members(
        get_latest_changes(changes, DEALER_FEED), DEALER_FEED
    )
    return (
        dealer_totals.join(current_dealers, "dealer_id", "left")
        .groupBy("sale_year", "tier_then", F.col("tier").alias("tier_now"))
        .agg(
            *sums("sale_rows"), F.count("dealer_id").alias("dealers"), *sums(*MEASURES)
        )
    )
