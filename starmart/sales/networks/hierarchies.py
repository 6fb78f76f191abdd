"""Revenue rollups over the region hierarchy and dealer takeover chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count, sum_or_zero, sums
from starmart.operators.graphs import build_closure_table, resolve_roots
from starmart.operators.history import get_latest_changes
from starmart.operators.skew import with_group_aggregates
from starmart.sales.data import raw_sales, read_table
from starmart.sales.model import DEALER_FEED, MEASURES
from starmart.workspace import materialize, prepare_for_reuse


def region_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's direct revenue and its totals including all descendant regions.

    Sales are pre-aggregated by region before the rollup. Regions that form a cycle
    count each other once.
    """
    regions = read_table(spark, data_dir, "sales_regions")
    direct_totals = (
        raw_sales(spark, data_dir)
        .groupBy("branch_id")
        .agg(row_count("sale_rows"), *sums(*MEASURES))
        .join(read_table(spark, data_dir, "branch_regions"), "branch_id")
        .groupBy(F.col("region_id").alias("node"))
        .agg(*sums("sale_rows", *MEASURES))
    )
    closure = build_closure_table(
        regions.selectExpr("region_id AS node", "parent_id AS parent")
    )
    depths = closure.groupBy(F.col("node").alias("region_id")).agg(
        F.max("distance").alias("ancestor_count")
    )
    subtree_totals = (
        closure.join(direct_totals, "node", "left")
        .groupBy(F.col("ancestor").alias("region_id"))
        .agg(
            sum_or_zero(F.expr("if(distance = 0, revenue, 0)")).alias("own_revenue"),
            sum_or_zero("sale_rows").alias("total_rows"),
            sum_or_zero("revenue").alias("total_revenue"),
            sum_or_zero("units_sold").alias("total_units"),
        )
    )
    region_names = regions.select("region_id", "region_name")
    return region_names.join(depths, "region_id").join(subtree_totals, "region_id")


def dealer_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each dealer to its final successor and sum historical revenue by that successor.

    A dealer is taken over if its latest change is a delete with a ``successor_id``. If the chain
    leads to a cycle, ``survivor_id`` is null.
    """
    changes = read_table(spark, data_dir, "dealer_changes").drop(
        *DEALER_FEED.attributes
    )
    dealers = prepare_for_reuse(
        get_latest_changes(changes, DEALER_FEED).selectExpr(
            "dealer_id",
            f"if({DEALER_FEED.is_delete}, successor_id, NULL) AS successor_id",
        )
    )
    roots = resolve_roots(dealers.dropna().toDF("node", "target"))
    revenue = raw_sales(spark, data_dir).groupBy("dealer_id").agg(*sums("revenue"))
    survivors = materialize(
        dealers.join(roots.withColumnRenamed("node", "dealer_id"), "dealer_id", "left")
        .join(revenue, "dealer_id", "left")
        .selectExpr(
            "dealer_id",
            "if(successor_id IS NULL, dealer_id, target) AS survivor_id",
            "int(if(successor_id IS NULL, 0, hops)) AS hops",
            "coalesce(revenue, 0) AS own_revenue",
        )
    )
    group_revenue = F.expr("sum(own_revenue) FILTER (WHERE survivor_id IS NOT NULL)")
    return with_group_aggregates(
        survivors, ["survivor_id"], group_revenue=group_revenue
    )
