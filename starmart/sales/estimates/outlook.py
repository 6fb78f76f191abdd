"""Sales forecasting and anomaly detection based on trend and seasonality."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import clip, sums, sums_or_zero
from starmart.operators.departures import (
    find_top_contributors,
    week_index,
    week_start,
    score_weekly_anomalies,
)
from starmart.operators.forecasts import SmoothingConfig, forecast_months
from starmart.sales.data import read_dated_sales, with_region
from starmart.workspace import run_in_parallel, materialize

# Larger orders are fleet deals, which are poor indicators of sales level and seasonality.
ORDER_UNITS_CAP = 10
MEMBER_COLUMNS = ("branch_id", "model_id")


def _with_amounts(sales_df: DataFrame, units_cap: int) -> DataFrame:
    units = F.col("units_sold")
    return sales_df.withColumns({"amount": units, "ordinary": clip(units, units_cap)})


def monthly_units_forecast(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2024, 10, 1),
    months: int = 3,
    units_cap: int = ORDER_UNITS_CAP,
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> DataFrame:
    """Forecast units per make for ``months`` months from ``start``, using only earlier sales.

    The result also includes actual units and a baseline, the mean of the previous twelve months.
    Units above ``units_cap`` in a single sale are distributed across all makes.
    """
    monthly_df = materialize(
        _with_amounts(
            read_dated_sales(spark, data_dir).where("product_name IS NOT NULL"),
            units_cap,
        )
        .groupBy("product_name", F.trunc("sale_date", "month").alias("month_start"))
        .agg(*sums_or_zero("amount", "ordinary"))
    )
    months_ago = F.months_between(F.lit(start), "month_start")
    trailing_year_df = (
        monthly_df.where(months_ago.between(1, 12))
        .groupBy("product_name")
        .agg(F.sum("amount").alias("last_year"))
    )
    return (
        forecast_months(monthly_df, "product_name", start, months, smoothing)
        .join(monthly_df, ["product_name", "month_start"], "left")
        .join(trailing_year_df, "product_name", "left")
        .selectExpr(
            "product_name",
            "month_start",
            "zeroifnull(amount) AS actual_units",
            "zeroifnull(last_year) / 12 AS baseline_units",
            "forecast AS forecast_units",
        )
    )


def unusual_sales_periods(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 4.0,
    max_contributors: int = 3,
    units_cap: int = ORDER_UNITS_CAP,
) -> DataFrame:
    """Detect weeks in which a region's or dealer's units deviate from its trend and seasonality.

    A week is flagged if its absolute ``score`` is at least ``threshold`` standard deviations.
    ``branch_ids`` and ``model_ids`` list up to ``max_contributors`` top contributors to the
    anomaly, largest first. Product returns are excluded, since they relate to earlier weeks.
    Sales are scored in full, but capped at ``units_cap`` units each when fitting the trend.
    ``thin_week`` flags low sales across all series, as happens when a week's data is incomplete.
    """
    sales_df = _with_amounts(
        read_dated_sales(spark, data_dir).where("units_sold > 0"), units_cap
    )
    sales_df = sales_df.withColumns(
        {"week": week_index("sale_date"), "squares": F.pow("ordinary", 2)}
    )
    series_keys = ["scope", "subject_id"]
    unpivot_expr = "stack(2, 'region', string(region_id), 'dealer', dealer_id) AS (scope, subject_id)"
    unpivoted_df = (
        with_region(sales_df, data_dir)
        .selectExpr("*", unpivot_expr)
        .dropna(subset=series_keys)
    )
    grouping_sets = [
        [*series_keys, "week", *member_cols]
        for member_cols in ([], *([name] for name in MEMBER_COLUMNS))
    ]
    grouping_labels = (F.when(F.grouping(name) == 0, name) for name in MEMBER_COLUMNS)
    totals_df = materialize(
        unpivoted_df.groupingSets(
            grouping_sets, *series_keys, "week", *MEMBER_COLUMNS
        ).agg(
            F.coalesce(*grouping_labels).alias("by_member"),
            *sums("amount", "ordinary", "squares"),
        )
    )
    weekly_df = totals_df.where("by_member IS NULL")
    anomalies_df = materialize(
        score_weekly_anomalies(weekly_df, series_keys).where(
            F.abs("score") >= threshold
        )
    )

    def find_contributors(member_col: str) -> DataFrame:
        member_totals_df = totals_df.where(F.col("by_member") == member_col)
        return find_top_contributors(
            member_totals_df, anomalies_df, series_keys, member_col, max_contributors
        )

    tasks = {
        member_col: partial(find_contributors, member_col)
        for member_col in MEMBER_COLUMNS
    }
    result_df = anomalies_df
    for contributors_df in run_in_parallel(spark, tasks).values():
        result_df = result_df.join(contributors_df, [*series_keys, "week"], "left")
    return result_df.withColumn("week_start", week_start("week")).selectExpr(
        *series_keys,
        "week_start",
        "if(score > 0, 'high', 'low') AS direction",
        "amount AS units_sold",
        "expected AS expected_units",
        "score",
        "thin_week",
        "coalesce(branch_id, array()) AS branch_ids",
        "coalesce(model_id, array()) AS model_ids",
    )
