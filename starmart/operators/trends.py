"""Period-over-period comparisons.

Data is aggregated to one row per group and period before windowing, so window size is bounded by
the number of periods. Windows use range frames over period numbers, so gaps never shift them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.dates import month_index
from starmart.functions.numbers import relative_change, sum_or_zero, sums_or_zero


def lag_by_periods(
    value: Column | str, by: Sequence[str], period: Column, offset: int = 1
) -> Column:
    """Return the group's value exactly ``offset`` periods earlier, or null if there is no such row."""
    lag_window = (
        Window.partitionBy(*by)
        .orderBy(period.cast("long"))
        .rangeBetween(-offset, -offset)
    )
    return F.max(value).over(lag_window)


def trailing_window(by: Sequence[str], period_col: str, num_periods: int) -> WindowSpec:
    """Return a window over the group's last ``num_periods`` periods, including the current one."""
    return Window.partitionBy(*by).orderBy(period_col).rangeBetween(1 - num_periods, 0)


def monthly_trend(
    df: DataFrame,
    by: Sequence[str],
    date_col: str,
    measure: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return monthly totals with the measure's ``month_growth``, ``year_growth`` and YTD total."""
    monthly_totals = (
        df.groupBy(*by, F.trunc(date_col, "month").alias("month_start"))
        .agg(*sums_or_zero(measure, *also))
        .withColumn("_month", month_index("month_start").cast("long"))
    )
    current, month = F.col(measure), F.col("_month")
    ytd_window = Window.partitionBy(*by, F.year("month_start")).orderBy("_month")
    return monthly_totals.withColumns(
        {
            "month_growth": relative_change(
                current, lag_by_periods(measure, by, month)
            ),
            "year_growth": relative_change(
                current, lag_by_periods(measure, by, month, 12)
            ),
            f"{measure}_ytd": F.sum(measure).over(ytd_window),
        }
    ).drop("_month")


def like_for_like(
    df: DataFrame, member_col: str, date_col: str, measure: str
) -> DataFrame:
    """Compare each quarter with its *base*, the same quarter of the prior year.

    Members are ``continuing`` if they have rows in both, ``gained`` if only in the current quarter
    and ``lost`` if only in the base. Returns the member count and measure total for each category.
    """
    quarterly_totals = df.groupBy(
        member_col, F.trunc(date_col, "quarter").alias("_quarter")
    ).agg(sum_or_zero(measure).alias("_amount"))
    # Emit each quarterly total twice: for its own quarter, and as the base for a year later.
    stack_sql = """stack(2, _quarter, _amount, NULL, add_months(_quarter, 12), NULL, _amount)
               AS (quarter_start, _now, _base)"""
    paired = (
        quarterly_totals.selectExpr(member_col, stack_sql)
        .groupBy(member_col, "quarter_start")
        .agg(F.max("_now").alias("_now"), F.max("_base").alias("_base"))
    )
    current, base = F.col("_now"), F.col("_base")
    is_gained = F.isnull(base)
    is_lost = F.isnull(current)
    is_continuing = ~is_gained & ~is_lost
    return (
        paired.groupBy("quarter_start")
        .agg(
            F.count_if(is_continuing).alias("continuing"),
            F.count_if(is_gained).alias("gained"),
            F.count_if(is_lost).alias("lost"),
            sum_or_zero(F.when(is_continuing, current)).alias(f"continuing_{measure}"),
            sum_or_zero(F.when(is_continuing, base)).alias(
                f"continuing_base_{measure}"
            ),
            sum_or_zero(F.when(is_gained, current)).alias(f"gained_{measure}"),
            sum_or_zero(F.when(is_lost, base)).alias(f"lost_{measure}"),
        )
        .where("continuing + gained > 0")
        .withColumn(
            "like_for_like_growth",
            relative_change(
                F.col(f"continuing_{measure}"), F.col(f"continuing_base_{measure}")
            ),
        )
    )
