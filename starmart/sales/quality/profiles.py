"""Sales feed profiling: column statistics, price outliers and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count, sums
from starmart.operators.quality import profile_columns
from starmart.operators.quantiles import medians
from starmart.operators.skew import lookup
from starmart.sales.data import read_priced_sales, raw_sales
from starmart.sales.model import ID_COLUMNS, MEASURES, SOURCE_COLUMNS, sale_date
from starmart.workspace import prepare_for_reuse

DELAY_BAND = """CASE WHEN delay IS NULL THEN 'undated'
                     WHEN delay < 0 THEN 'early'
                     WHEN delay <= 1 THEN 'prompt'
                     WHEN delay <= 7 THEN 'week'
                     WHEN delay <= 30 THEN 'month'
                     WHEN delay <= 90 THEN 'quarter'
                     ELSE 'older' END"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column per load to detect data drift."""
    return profile_columns(raw_sales(spark, data_dir), ["load_no"], SOURCE_COLUMNS)


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3, min_rows: int = 5
) -> DataFrame:
    """Find likely data entry errors: unit prices over ``factor`` times above or below the median.

    Uses the exact median per model and year, skipping groups with fewer than ``min_rows`` rows.
    """
    group_keys = ["model_id", "sale_year"]
    sales = read_priced_sales(spark, data_dir).dropna(subset=group_keys)
    median_prices = (
        medians(sales, group_keys, "revperunit")
        .where(F.col("row_count") >= min_rows)
        .select(*group_keys, F.col("median").alias("median_price"))
    )
    price = F.col("revperunit")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup(sales, prepare_for_reuse(median_prices), group_keys, "inner")
        .select(
            *ID_COLUMNS,
            "sale_year",
            *MEASURES,
            price,
            median,
            direction.alias("direction")
        )
        .where("direction IS NOT NULL")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from sale to arrival per load, to help size an extract's lookback window."""
    return (
        raw_sales(spark, data_dir)
        .withColumn("delay", F.datediff(F.to_date("received_at"), sale_date()))
        .groupBy("load_no", F.expr(DELAY_BAND).alias("delay_band"))
        .agg(
            row_count("sale_rows"),
            *sums("revenue"),
            F.max("delay").alias("max_delay_days")
        )
        .withColumn(
            "share_of_load",
            F.col("sale_rows") / F.sum("sale_rows").over(Window.partitionBy("load_no")),
        )
    )
