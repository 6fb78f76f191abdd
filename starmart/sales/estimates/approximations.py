"""Fast approximate metrics computed from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count, sums
from starmart.operators.sampling import stratified_sample
from starmart.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    frequent_values,
    coalesce_to_cores,
)
from starmart.sales.data import read_dated_sales, read_priced_sales, raw_sales
from starmart.sales.model import SALES_STAR
from starmart.sources.store import Store

PRICE_QUANTILES = {
    "price_p25": 0.25,
    "price_p50": 0.5,
    "price_p75": 0.75,
    "price_p99": 0.99,
}


def approx_active_branches(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate the number of distinct branches selling each make by month, by year and overall.

    One sketch is stored per make and month, and all three grains are rolled up from those sketches.
    """
    monthly_keys = ["product_name", "sale_year", "sale_month"]
    sketches_df = (
        coalesce_to_cores(read_dated_sales(spark, data_dir))
        .where("branch_id IS NOT NULL")
        .groupBy(*monthly_keys)
        .agg(row_count("sale_rows"), distinct_sketch("branch_id").alias("branches"))
    )
    store = Store(spark, location)
    store.save({"monthly_branches": sketches_df})

    grain = F.expr(
        "elt(1 + grouping(sale_year) + grouping(sale_month), 'month', 'year', 'all')"
    )
    estimate = distinct_estimate("branches").alias("branches_estimate")
    return (
        store.read("monthly_branches")
        .groupingSets([monthly_keys, monthly_keys[:2], monthly_keys[:1]], *monthly_keys)
        .agg(grain.alias("grain"), *sums("sale_rows"), estimate)
        .select(
            "product_name", "grain", *monthly_keys[1:], "sale_rows", "branches_estimate"
        )
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate revenue-per-unit quantiles by make and overall, within ``rank_error``."""
    quantiles = F.percentile_approx(
        "revperunit", list(PRICE_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        coalesce_to_cores(read_priced_sales(spark, data_dir))
        .rollup("product_name")
        .agg(
            (F.grouping("product_name") == 1).alias("is_total"),
            row_count("sale_rows"),
            quantiles.alias("prices"),
        )
        .selectExpr(
            "is_total",
            "product_name",
            "sale_rows",
            *(
                f"prices[{index}] AS {name}"
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )


def approx_hot_members(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys: branch, dealer, model and date IDs in at least ``min_share`` of all sales."""
    natural_keys = {
        dimension.name: dimension.natural_key for dimension in SALES_STAR.dimensions
    }
    hot_keys_df = frequent_values(raw_sales(spark, data_dir), natural_keys, min_share)
    return hot_keys_df.toDF("dimension", "natural_id", "rows_estimate", "total_rows")


def dashboard_sample(
    spark: SparkSession, data_dir: str, downsample_factor: int = 100, seed: int = 0
) -> DataFrame:
    """Return a weighted, reproducible sample of the sales, stratified by make and year."""
    strata = ["product_name", "sale_year"]
    return stratified_sample(
        raw_sales(spark, data_dir), strata, downsample_factor, seed
    )
