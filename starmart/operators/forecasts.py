"""Monthly forecasts for many series, each modeled as a drifting share of the market trend."""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index
from starmart.operators.seasons import MIN_SHARE, fit_seasonal_trend, period_weights


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing parameters for the forecast.

    Attributes:
        largest_month: Cap on a monthly amount, as a multiple of the series' median. Limits the
            impact of a bad load.
        half_life: Number of months over which an observation's weight halves.
        drift_damping: Fraction of the fitted share drift to extrapolate, for up to two half-lives.
    """

    largest_month: float = 5
    half_life: float = 6
    drift_damping: float = 0.5


def forecast_months(
    monthly_df: DataFrame,
    key: str,
    start: dt.date,
    horizon: int,
    config: SmoothingConfig = SmoothingConfig(),
) -> DataFrame:
    """Return a ``forecast`` per key and ``month_start`` for ``horizon`` months from ``start``.

    ``monthly_df`` is a materialized table with one row per key and ``month_start``: the ``amount``,
    and its ``ordinary`` part, which excludes the excess from outlier rows. The model is fitted on
    all months before ``start`` and ignores later ones. Forecasts are never negative.
    """
    start_month = start.year * 12 + start.month - 1
    cap = config.largest_month * F.median(F.abs("ordinary")).over(
        Window.partitionBy(key)
    )
    monthly_df = (
        monthly_df.withColumn("month", month_index("month_start"))
        .where(F.col("month") < start_month)
        .withColumn("ordinary", F.least("ordinary", cap))
    )
    market = (
        monthly_df.groupBy("month").agg(F.sum("ordinary"), F.sum("amount")).collect()
    )
    totals = {month: capped for month, capped, _ in market}
    months = range(min(totals, default=start_month - 1), start_month)
    # Compensate for outlier capping with one uplift factor shared by all series.
    uplift = np.median(
        [amount / capped for _, capped, amount in market if capped > 0] or [1]
    )

    def forecast(step: int) -> Column:
        baseline, with_drift = (
            F.sum(
                F.col("ordinary")
                * F.get(F.lit(weights * uplift), F.col("month") - months[0])
            )
            for weights in _forecast_weights(totals, months, start_month + step, config)
        )
        return F.greatest(with_drift, MIN_SHARE * baseline, F.lit(0.0))

    return (
        monthly_df.groupBy(key)
        .agg(F.array(*map(forecast, range(horizon))).alias("forecasts"))
        .select(key, F.posexplode("forecasts").alias("ahead", "forecast"))
        .select(
            key, F.add_months(F.lit(start), "ahead").alias("month_start"), "forecast"
        )
    )


def _forecast_weights(
    totals: Mapping[int, float],
    months: Sequence[int],
    target_month: int,
    config: SmoothingConfig,
) -> np.ndarray:
    """Return each training month's weight in the ``target_month`` forecast, without and with drift.

    Market share is fitted by weighted least squares, favoring recent months. The fit is linear in
    the amounts, so one set of weights applies to every series and missing months implicitly count
    as zero.
    """
    month_weights = period_weights(totals)
    if not month_weights:
        return np.zeros((2, len(months)))
    predict_market = fit_seasonal_trend(totals, lambda month: month % 12, 12)
    times = np.array(months, dtype=float)
    market = predict_market(months)
    decay = 0.5 ** (np.maximum(max(month_weights) - times, 0) / config.half_life)
    fit_weights = (
        np.array([month_weights.get(month, 0) for month in months]) * market * decay
    )
    fit_weights /= fit_weights.sum()
    mean_time = fit_weights @ times
    variance = fit_weights @ (times - mean_time) ** 2 + 1
    damped_horizon = config.drift_damping * min(
        target_month - mean_time, 2 * config.half_life
    )
    baseline = fit_weights * predict_market([target_month])[0] / market
    return np.stack(
        [baseline, baseline * (1 + damped_horizon * (times - mean_time) / variance)]
    )
