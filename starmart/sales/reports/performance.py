"""Sales performance reports on the stored star schema, with drill-down and drill-through."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import (
    sum_or_zero,
    sums,
    sums_or_zero,
    overflow_safe_sum,
)
from starmart.operators.cubes import rollup_with_subtotals
from starmart.operators.ranking import top_n_per_group
from starmart.sales.data import read_stored_star
from starmart.sales.model import BRANCH, DATE, DEALER, MEASURES, MODEL
from starmart.workspace import prepare_for_reuse


def sales_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units, revenue per unit and total revenue share by dealer and model family.

    Revenue per unit is a ratio of sums, not an average of per-row ratios.
    """
    star = read_stored_star(spark, data_dir)
    totals = star.totals(DEALER, MODEL)
    total_revenue = totals.select(overflow_safe_sum("revenue")).scalar()
    return (
        star.widen(DEALER, MODEL, facts=totals)
        .groupBy("dealer_id", "model_name")
        .agg(*sums("fact_rows", *MEASURES))
        .withColumn("revenue_per_unit", F.try_divide("revenue", "units_sold"))
        .withColumn("revenue_share", F.try_divide("revenue", total_revenue))
    )


def top_models_per_family(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each family's top ``count`` models by revenue, with their share of family revenue."""
    models = prepare_for_reuse(
        read_stored_star(spark, data_dir)
        .widen(MODEL)
        .where("model_id IS NOT NULL")
        .groupBy("model_name", "model_id")
        .agg(*sums_or_zero(*MEASURES))
    )
    families = models.groupBy("model_name").agg(
        overflow_safe_sum("revenue").alias("family_revenue")
    )
    return (
        top_n_per_group(
            models, ["model_name"], "revenue", "model_id", count, rank="model_rank"
        )
        .join(families, "model_name")
        .withColumn("family_share", F.try_divide("revenue", "family_revenue"))
        .select("model_name", "model_rank", "model_id", *MEASURES, "family_share")
    )


def drill_down_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up by dealer, branch and model family, with each subtotal's share of parent revenue."""
    star = read_stored_star(spark, data_dir)
    dimensions = (BRANCH, DEALER, MODEL)
    totals = star.widen(*dimensions, facts=star.totals(*dimensions))
    aggregates = sums_or_zero("fact_rows", *MEASURES)
    return rollup_with_subtotals(
        totals, ["dealer_id", "branch_id", "model_name"], aggregates, "revenue"
    )


def drill_through_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the underlying fact rows for each model family and its top dealer by revenue."""
    star = read_stored_star(spark, data_dir)
    cell_keys = ["model_name", "dealer_id"]
    cells = (
        star.widen(DEALER, MODEL, facts=star.totals(DEALER, MODEL))
        .dropna(subset=cell_keys)
        .groupBy(*cell_keys)
        .agg(sum_or_zero("revenue").alias("cell_revenue"))
    )
    top_dealers = top_n_per_group(
        cells, ["model_name"], "cell_revenue", "dealer_id", 1, rank="place"
    )
    facts = star.facts_behind(
        prepare_for_reuse(top_dealers), {"model_name": MODEL, "dealer_id": DEALER}
    )
    return star.widen(BRANCH, DATE, facts=facts).select(
        *cell_keys,
        "cell_revenue",
        "dealer_name",
        *BRANCH.columns,
        "model_id",
        "date_id",
        *MEASURES
    )
