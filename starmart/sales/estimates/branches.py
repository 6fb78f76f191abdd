"""Branch segmentation and peer-based vehicle model recommendations."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count
from starmart.operators.peers import segment, recommend_items
from starmart.operators.schema import derive_columns
from starmart.sales.data import read_dated_sales, read_priced_sales
from starmart.sales.model import MODEL_FAMILY

# Models are launched and discontinued, so a sale's weight decays with this half-life.
POPULARITY_HALF_LIFE_DAYS = 180


def branch_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster branches into ``num_segments`` peer segments by volume, price level and order size."""
    features = {
        "log_rows": F.log(F.count("*")),
        "mean_log_price": F.avg(F.log("revperunit")),
        "mean_log_units": F.avg(F.log("units_sold")),
    }
    features_df = (
        read_priced_sales(spark, data_dir)
        .where("branch_id IS NOT NULL")
        .groupBy("branch_id")
        .agg(*(expr.alias(name) for name, expr in features.items()))
    )
    return segment(features_df, list(features), num_segments)


def branch_model_suggestions(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = dt.date(2024, 7, 1),
    top_n: int = 5,
) -> DataFrame:
    """Recommend ``top_n`` models that each branch had not sold before ``as_of``.

    Recommendations are the recent best sellers of branches with a similar mix of model families.
    """
    sales_df = (
        read_dated_sales(spark, data_dir)
        .where("units_sold > 0 AND branch_id IS NOT NULL AND model_id IS NOT NULL")
        .where(F.col("sale_date") < as_of)
    )
    recency_weight = 0.5 ** (
        F.datediff(F.lit(as_of), "sale_date") / POPULARITY_HALF_LIFE_DAYS
    )
    branch_model_df = sales_df.groupBy("branch_id", "model_id").agg(
        row_count("uses"), F.log1p(F.sum(recency_weight)).alias("strength")
    )
    interactions_df = derive_columns(branch_model_df, MODEL_FAMILY).withColumnsRenamed(
        {"branch_id": "user", "model_id": "item", "model_name": "kind"}
    )
    return recommend_items(interactions_df, top_n).toDF(
        "branch_id", "suggestion_rank", "model_id"
    )
