"""Estimate the expected revenue of a sale.

Log unit price is modelled as the sum of the model's list price, a yearly trend, a volume discount
and a branch effect. List prices are medians and all other terms are fitted to clipped residuals,
so the fit is robust to outliers such as incorrectly scaled amounts.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import clip, row_count, sums
from starmart.operators.skew import lookup_each
from starmart.sales.data import read_dated_sales
from starmart.sales.model import ID_COLUMNS
from starmart.workspace import materialize

# Prices more than about a third from the list price are outliers rather than negotiated prices.
MAX_ERROR = 0.3
# Cap on the combined trend, volume discount and branch adjustment, on the log scale.
MAX_ADJUSTMENT = 2.0
# Pseudo-count of sales used to shrink each branch effect towards zero.
BRANCH_PRIOR_SALES = 3
# Histogram bin width for list prices on the log scale (half a percent).
PRICE_STEP = 0.005
FEATURES = ("years", "size")


@dataclass(frozen=True)
class PriceModel:
    """A fitted log-linear price model.

    Attributes:
        list_prices: Median log price and feature means at each ``grain``: model, make and
            overall. Coarser grains are the fallback for unseen IDs.
        yearly_rise: Change in log price per year.
        size_effect: Change in log price per unit increase in log units sold.
        branch_levels: Each branch's log price offset (``level``) after the other terms.
    """

    list_prices: DataFrame
    yearly_rise: float
    size_effect: float
    branch_levels: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame) -> "PriceModel":
        """Fit the model to dated sales with positive revenue and units."""
        train = _with_features(sales).withColumn(
            "log_price", F.expr("ln(revenue / units_sold)")
        )
        list_prices = _estimate_list_prices(train)

        # Compute the per-branch sufficient statistics for the remaining terms in a single pass.
        residual = clip(F.expr("log_price - list_price"), MAX_ERROR)
        branch_stats = materialize(
            _join_list_prices(train, list_prices)
            .withColumn("error", residual)
            .groupBy("branch_id")
            .agg(
                row_count("sales"),
                *sums("error", *FEATURES),
                *(
                    F.expr(f"sum(error * {name}) AS error_by_{name}")
                    for name in FEATURES
                ),
                *(
                    F.expr(f"sum({name} * {name}) AS squared_{name}")
                    for name in FEATURES
                ),
            )
        )
        slope_sql = "zeroifnull(sum(error_by_{0}) / (sum(squared_{0}) + 1))"
        yearly_rise, size_effect = branch_stats.selectExpr(
            *map(slope_sql.format, FEATURES)
        ).first()
        branch_residual = F.col("error") - _price_adjustment(yearly_rise, size_effect)
        level = (branch_residual / (F.col("sales") + BRANCH_PRIOR_SALES)).alias("level")
        return cls(
            list_prices,
            yearly_rise,
            size_effect,
            branch_stats.select("branch_id", level),
        )

    def estimate(self, sales: DataFrame) -> DataFrame:
        """Add an ``estimated_revenue`` column to dated sales with positive units."""
        features = _with_features(sales)
        joined = _join_list_prices(
            features, self.list_prices, branch_id=self.branch_levels
        )
        offset = _price_adjustment(self.yearly_rise, self.size_effect) + F.zeroifnull(
            "level"
        )
        revenue = F.exp(F.col("list_price") + clip(offset, MAX_ADJUSTMENT)) * F.col(
            "units_sold"
        )
        return joined.select(*sales.columns, revenue.alias("estimated_revenue"))


def _with_features(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            "model": F.lower(F.trim("model_id")),
            "make": F.lower(F.trim("product_name")),
            "years": F.unix_date("sale_date") / 365.25,
            "size": F.log("units_sold"),
        }
    )


def _estimate_list_prices(train: DataFrame) -> DataFrame:
    """Compute median log price and feature means per ``grain`` and ``name`` from a histogram."""
    price_bin = F.expr(f"rint(log_price / {PRICE_STEP}D) * {PRICE_STEP}D").alias(
        "log_price"
    )
    # The median buffers one entry per bin, so its memory use does not grow with the row count.
    means = [f"sum({name}) / sum(sales) AS {name}" for name in FEATURES]
    stats_sql = (
        f"struct(percentile(log_price, 0.5, sales) AS log_price, {', '.join(means)})"
    )
    return materialize(
        train.groupBy("model", "make", price_bin)
        .agg(row_count("sales"), *sums(*FEATURES))
        .selectExpr(
            "*", "stack(3, 'model', model, 'make', make, 'all', '') AS (grain, name)"
        )
        .groupBy("grain", "name")
        .agg(F.expr(stats_sql).alias("typical"))
    )


def _join_list_prices(
    sales: DataFrame, list_prices: DataFrame, **lookups: DataFrame
) -> DataFrame:
    """Add ``list_price`` from the finest matching grain, and centre the features on its means.

    ``lookups`` are additional lookup tables to join, keyed by join column.
    """

    def get_prices(grain: str) -> DataFrame:
        prices = list_prices.where(F.col("grain") == grain)
        return prices.selectExpr(f"name AS {grain}", f"typical AS of_{grain}")

    joined = lookup_each(
        sales, {"model": get_prices("model"), "make": get_prices("make"), **lookups}
    )
    overall = list_prices.where("grain = 'all'").select("typical").scalar()
    return joined.withColumn(
        "typical", F.coalesce("of_model", "of_make", overall)
    ).withColumns(
        {
            "list_price": F.expr("zeroifnull(typical.log_price)"),
            "years": F.expr("zeroifnull(years - typical.years)"),
            "size": F.expr("zeroifnull(size - typical.size)"),
        }
    )


def _price_adjustment(yearly_rise: float, size_effect: float) -> Column:
    return F.col("years") * yearly_rise + F.col("size") * size_effect


def revenue_estimates(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 7, 1)
) -> DataFrame:
    """Estimate revenue for sales on or after ``start``, training only on earlier sales.

    The estimate ignores the sale's own revenue, so it can be used to impute or validate that value.
    """
    sales = read_dated_sales(spark, data_dir).where("units_sold > 0")
    is_training = F.col("sale_date") < start
    model = PriceModel.fit(sales.where(is_training).where("revenue > 0"))
    return model.estimate(sales.where(~is_training)).select(
        *ID_COLUMNS, "sale_date", "units_sold", "revenue", "estimated_revenue"
    )
