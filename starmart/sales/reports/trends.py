"""Time series reports on sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import sums, sums_or_zero
from starmart.operators.skew import lookup
from starmart.operators.trends import (
    like_for_like,
    monthly_trend,
    lag_by_periods,
    trailing_window,
)
from starmart.sales.data import read_dated_sales, read_priced_sales, read_table
from starmart.sales.model import MEASURES
from starmart.workspace import materialize


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by make, with MoM and YoY growth and the year-to-date total."""
    sales = read_dated_sales(spark, data_dir)
    return monthly_trend(
        sales, ["product_name"], "sale_date", "revenue", also=["units_sold"]
    )


def regional_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trends by direct branch region; missing and unknown regions form one group."""
    regions = read_table(spark, data_dir, "sales_regions").select(
        "region_id", "region_name"
    )
    branch_regions = read_table(spark, data_dir, "branch_regions")
    branches = materialize(lookup(branch_regions, regions, ["region_id"], "inner"))
    sales = lookup(read_dated_sales(spark, data_dir), branches, ["branch_id"])
    return monthly_trend(
        sales, regions.columns, "sale_date", "revenue", also=["units_sold"]
    )


def dealer_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's daily and trailing 7-, 30- and 365-day revenue on days with sales."""
    daily = (
        read_dated_sales(spark, data_dir)
        .where("dealer_id IS NOT NULL")
        .groupBy("dealer_id", "sale_date")
        .agg(*sums_or_zero("revenue"))
        .withColumn("day", F.unix_date("sale_date"))
    )
    windows = {
        days: trailing_window(["dealer_id"], "day", days) for days in (7, 30, 365)
    }
    rolling = {
        f"revenue_{days}d": F.sum("revenue").over(window)
        for days, window in windows.items()
    }
    rolling["active_days_30d"] = F.count("*").over(windows[30])
    return daily.withColumns(rolling).drop("day")


def same_branch_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each quarter's YoY revenue change into continuing, gained and lost branches."""
    sales = read_dated_sales(spark, data_dir).where("branch_id IS NOT NULL")
    return like_for_like(sales, "branch_id", "sale_date", "revenue").withColumnsRenamed(
        {status: f"{status}_branches" for status in ("continuing", "gained", "lost")}
    )


def price_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each model's year-over-year revenue change into volume and price effects.

    Volume uses the prior-year price and price uses current-year units, so they sum to the change.
    """
    prior = lag_by_periods(
        F.struct(*MEASURES, "unit_price"), ["model_id"], F.col("sale_year")
    )
    return (
        read_priced_sales(spark, data_dir)
        .dropna(subset=["model_id", "sale_year"])
        .groupBy("model_id", "sale_year")
        .agg(*sums(*MEASURES))
        .withColumn("unit_price", F.try_divide("revenue", "units_sold"))
        .withColumn("prior", prior)
        .selectExpr(
            "* EXCEPT (prior)",
            "revenue - prior.revenue AS revenue_change",
            "(units_sold - prior.units_sold) * prior.unit_price AS volume_effect",
            "(unit_price - prior.unit_price) * units_sold AS price_effect",
        )
    )
