"""End-to-end full and incremental loads of raw sales into the star schema."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count, sums
from starmart.operators.facts import StarTables
from starmart.operators.skew import join_on
from starmart.plans.star import Star
from starmart.sales.data import raw_sales
from starmart.sales.model import (
    BRANCH,
    CALENDAR,
    DATE,
    ID_COLUMNS,
    MEASURES,
    MODEL,
    NAME_COLUMNS,
    SALES_STAR,
    WIDE_COLUMNS,
)
from starmart.specs import Summary

DEALER_FAMILY_SUMMARY = Summary(
    "sales_by_dealer_and_family", by=("dealer_id", "model_name")
)


def star_initial_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Build the layers and star from all raw sales in one load, and return denormalized facts."""
    star = Star(spark, SALES_STAR, location, prefix)
    star.load_as_one(raw_sales(spark, data_dir))
    return star.current().widen().select(*WIDE_COLUMNS, *SALES_STAR.surrogate_keys)


def star_incremental_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Apply all pending loads to the star, and return denormalized facts.

    Existing members keep their surrogate keys, and facts restated by a later load are overwritten.
    """
    star = Star(spark, SALES_STAR, location, prefix)
    star.load(raw_sales(spark, data_dir))
    return star.current().widen().select(*WIDE_COLUMNS, *SALES_STAR.surrogate_keys)


def star_as_of_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
    load_no: int = 3,
) -> DataFrame:
    """Run all loads, then read a consistent snapshot of facts and names as of ``load_no``."""
    star = Star(spark, SALES_STAR, location, prefix)
    star.load(raw_sales(spark, data_dir))
    return star.as_of(load_no).widen().select(*ID_COLUMNS, *NAME_COLUMNS, *MEASURES)


def star_type2_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Run all loads with an SCD Type 2 branch dimension, and return each version with fact totals.

    A fact references the branch version that was current at load time, until it is restated.
    """
    branch = replace(BRANCH, keep_history=True)
    star = Star(spark, SALES_STAR.with_dimension(branch), location, prefix)
    star.load(raw_sales(spark, data_dir))

    tables = star.current()
    totals = tables.fact.groupBy("dim_branch_key").agg(
        row_count("fact_rows"), *sums("revenue")
    )
    return (
        tables.members(branch)
        .join(totals, "dim_branch_key", "left")
        .selectExpr(
            *branch.columns,
            "dim_branch_key",
            "valid_from AS from_load",
            "valid_to AS to_load",
            "is_current",
            "coalesce(fact_rows, 0) AS fact_rows",
            "coalesce(revenue, 0) AS revenue",
        )
    )


def star_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Build a star with a calendar dimension, and report monthly sales by model family.

    A fact's month comes from the calendar entry for its ``date_id``, not from its source rows.
    """
    star = Star(spark, SALES_STAR.with_dimension(CALENDAR), location, prefix)
    star.load_as_one(raw_sales(spark, data_dir))
    return (
        star.current()
        .widen(CALENDAR, MODEL)
        .groupBy(F.trunc("calendar_date", "month").alias("month_start"), "model_name")
        .agg(row_count("fact_rows"), *sums(*MEASURES))
    )


def summary_table_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Run all loads, and return an incrementally maintained summary by dealer and model family.

    Each load adds the facts that it writes and subtracts those that it replaces.
    """
    star = Star(
        spark, replace(SALES_STAR, summaries=(DEALER_FAMILY_SUMMARY,)), location, prefix
    )
    star.load(raw_sales(spark, data_dir))
    return star.current().tables[DEALER_FAMILY_SUMMARY.table]


def partitioned_fact_merge(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Backfill the earlier loads, merge the last one, and report merge metrics per ``date_id``.

    The fact table is range-partitioned by date; a merge rewrites only files with restated facts.
    """
    sales = raw_sales(spark, data_dir)
    star = Star(spark, SALES_STAR, location, prefix)
    last_load = sales.agg(F.max("load_no")).first()[0] or 0
    star.load(sales.where(F.col("load_no") < last_load), together=True)
    star.load(sales)

    def aggregate_by_date(tables: StarTables, *aggregates: Column) -> DataFrame:
        return tables.widen(DATE).groupBy("date_id").agg(*aggregates)

    before = aggregate_by_date(star.as_of(last_load - 1), row_count("rows_before"))
    after = aggregate_by_date(
        star.current(),
        row_count("fact_rows"),
        F.count_if(F.col("load_no") == last_load).alias("written"),
        *sums(*MEASURES),
    )
    return (
        join_on(after, before, ["date_id"], nulls_match=True)
        .withColumn("inserted", F.expr("fact_rows - coalesce(rows_before, 0)"))
        .selectExpr(
            "date_id",
            "fact_rows",
            "inserted",
            "written - inserted AS replaced",
            *MEASURES,
        )
    )
