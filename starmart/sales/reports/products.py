"""Regional sales and pricing reports by make and model family."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count, sums
from starmart.operators.cubes import cube_with_distinct_counts
from starmart.operators.quantiles import TOTAL_WEIGHT_COLUMN, weighted_percentiles
from starmart.operators.skew import lookup
from starmart.sales.data import read_priced_sales, raw_sales, read_table, with_region
from starmart.sales.model import MEASURES
from starmart.workspace import materialize, prepare_for_reuse


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of totals and distinct branch and dealer counts over year, make and region."""
    base_totals = (
        raw_sales(spark, data_dir)
        .groupBy("sale_year", "product_name", "branch_id", "dealer_id")
        .agg(row_count("sale_rows"), *sums(*MEASURES))
        .join(read_table(spark, data_dir, "branch_regions"), "branch_id", "left")
    )
    return cube_with_distinct_counts(
        prepare_for_reuse(base_totals),
        flags={
            "sale_year": "by_year",
            "product_name": "by_product",
            "region_id": "by_region",
        },
        measures=["sale_rows", *MEASURES],
        distinct={"branches": "branch_id", "dealers": "dealer_id"},
    )


def regional_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each make's share of a region's yearly units with its share across all regions."""
    sales = raw_sales(spark, data_dir).where("units_sold > 0 AND sale_year IS NOT NULL")
    shares = base_totals = materialize(
        with_region(sales, data_dir)
        .groupBy("sale_year", "region_id", "product_name")
        .agg(*sums("units_sold"))
    )
    for total_column, group_keys in {
        "region_units": ["sale_year", "region_id"],
        "product_units": ["sale_year", "product_name"],
        "year_units": ["sale_year"],
    }.items():
        totals = base_totals.groupBy(*group_keys).agg(
            F.sum("units_sold").alias(total_column)
        )
        shares = lookup(
            shares, totals, group_keys, nulls_match=True, sample_from=base_totals
        )
    return shares.selectExpr(
        *base_totals.columns,
        "units_sold / region_units AS regional_share",
        "product_units / year_units AS overall_share",
    ).withColumn("share_index", F.expr("regional_share / overall_share"))


def unit_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact p10, p50 and p90 prices per model family and year, weighted by units sold."""
    percentiles = weighted_percentiles(
        read_priced_sales(spark, data_dir),
        ["model_name", "sale_year"],
        value="revperunit",
        weight="units_sold",
        percents={"price_p10": 10, "price_p50": 50, "price_p90": 90},
    )
    return percentiles.withColumnRenamed(TOTAL_WEIGHT_COLUMN, "units_sold")
