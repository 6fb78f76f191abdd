"""Load audits and reconciliation, computed from the raw layer as an independent check on the star.

Sales are first aggregated to one row per load and fact or dimension member. Each window partition
therefore has at most one row per load, regardless of key skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count, sum_or_zero, sums, sums_or_zero
from starmart.operators.dimensions import batch_members
from starmart.operators.merge import union_all
from starmart.sales.data import raw_sales
from starmart.sales.model import ID_COLUMNS, MEASURES, SALES_STAR
from starmart.specs import Dimension


def _aggregate_facts_by_load(sales: DataFrame) -> DataFrame:
    return sales.groupBy("load_no", *ID_COLUMNS).agg(
        row_count("raw_rows"), *sums(*MEASURES)
    )


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts inserted or updated by each load, with their old and new measures.

    No-op updates are omitted. Replaying the feed in order reproduces the fact table.
    """
    measures = F.struct(*MEASURES)
    return (
        _aggregate_facts_by_load(raw_sales(spark, data_dir))
        .withColumn(
            "old",
            F.lag(measures).over(Window.partitionBy(*ID_COLUMNS).orderBy("load_no")),
        )
        .where(~measures.eqNullSafe(F.col("old")))
        .selectExpr(
            "load_no",
            *ID_COLUMNS,
            "if(old IS NULL, 'insert', 'update') AS change_type",
            "old.revenue AS old_revenue",
            "old.units_sold AS old_units",
            "revenue AS new_revenue",
            "units_sold AS new_units",
        )
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's raw rows and revenue with its current and superseded facts."""
    is_current = F.col("load_no") == F.max("load_no").over(
        Window.partitionBy(*ID_COLUMNS)
    )
    return (
        _aggregate_facts_by_load(raw_sales(spark, data_dir))
        .withColumn("is_current", is_current)
        .groupBy("load_no")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            sum_or_zero("revenue").alias("raw_revenue"),
            row_count("facts_written"),
            F.count_if("is_current").alias("facts_current"),
            sum_or_zero(F.expr("if(is_current, revenue, 0)")).alias("current_revenue"),
            sum_or_zero(F.expr("if(is_current, 0, revenue)")).alias("replaced_revenue"),
        )
    )


def dimension_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated and unchanged members for each load and dimension."""
    sales = raw_sales(spark, data_dir)

    def count_changes(dimension: Dimension) -> DataFrame:
        state = F.struct(dimension.natural_key, *dimension.attributes)
        member_window = Window.partitionBy(dimension.natural_key).orderBy("load_no")
        return (
            batch_members(sales, dimension, "load_no")
            .withColumn("same", state == F.lag(state).over(member_window))
            .groupBy("load_no", F.lit(dimension.name).alias("dimension"))
            .agg(
                F.expr("count_if(same IS NULL) AS inserted"),
                F.expr("count_if(NOT same) AS updated"),
                F.expr("count_if(same) AS unchanged"),
            )
        )

    dim_names = F.lit([dimension.name for dimension in SALES_STAR.dimensions])
    load_spine = (
        sales.select("load_no").distinct().withColumn("dimension", F.explode(dim_names))
    )
    cumulative_window = Window.partitionBy("dimension").orderBy("load_no")
    return (
        union_all([load_spine, *map(count_changes, SALES_STAR.dimensions)])
        .groupBy("load_no", "dimension")
        .agg(*sums_or_zero("inserted", "updated", "unchanged"))
        .withColumn("members_after", F.sum("inserted").over(cumulative_window))
    )
