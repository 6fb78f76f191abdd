"""Revenue rankings: the dealer leaderboard and branch Pareto analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import sums, sums_or_zero
from starmart.operators.ranking import with_cumulative_share, with_rank
from starmart.operators.trends import lag_by_periods
from starmart.sales.data import raw_sales
from starmart.workspace import prepare_for_reuse


def dealer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dealers by revenue within each year and add the year-over-year rank change."""
    totals = prepare_for_reuse(
        raw_sales(spark, data_dir)
        .where("sale_year IS NOT NULL AND dealer_id IS NOT NULL")
        .groupBy("sale_year", "dealer_id")
        .agg(*sums_or_zero("revenue"))
    )
    return (
        with_rank(totals, ["sale_year"], "revenue", "revenue_rank")
        .withColumn(
            "previous_rank",
            lag_by_periods("revenue_rank", ["dealer_id"], F.col("sale_year")),
        )
        .withColumn("places_gained", F.expr("previous_rank - revenue_rank"))
    )


def branch_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches with positive revenue, highest first, and add the cumulative revenue share."""
    branches = (
        raw_sales(spark, data_dir)
        .where("branch_id IS NOT NULL")
        .groupBy("branch_id")
        .agg(*sums("revenue"))
        .where("revenue > 0")
    )
    return with_cumulative_share(
        branches, "revenue", ties="branch_id"
    ).withColumnsRenamed(
        {"position": "branch_rank", "running_total": "running_revenue"}
    )
