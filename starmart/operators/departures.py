"""Weekly anomaly detection against a seasonal trend, with contribution analysis."""

import datetime as dt
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import top_n_per_group
from starmart.operators.seasons import MIN_SHARE, fit_seasonal_trend, period_weights
from starmart.operators.skew import join_on, lookup
from starmart.workspace import materialize

_EPOCH_MONDAY = dt.date(1, 1, 1)
# A run of low-volume weeks further than this from all other sales is treated as outlier dates.
MAX_GAP_WEEKS = 26
# The fit window ends at a series' last sale, but spans at least this many weeks.
MIN_FIT_WEEKS = 26


def week_index(date_col: str) -> Column:
    """Return whole weeks since the epoch Monday, so consecutive weeks are consecutive integers."""
    return F.expr(f"int(datediff(`{date_col}`, DATE '{_EPOCH_MONDAY}') div 7)")


def week_start(week: str) -> Column:
    """Convert a ``week_index`` to the date of its Monday."""
    return F.expr(f"date_add(DATE '{_EPOCH_MONDAY}', `{week}` * 7)")


def score_weekly_anomalies(weekly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score each week of each series against the amount ``expected`` from trend and seasonality.

    ``weekly_df`` is a materialized table with one row per series (identified by ``keys``) and
    ``week``: the positive ``amount``, its ``ordinary`` part, and the sum of that part's
    ``squares``. Every row is scored. Missing weeks from a series' first sale to the end of the data
    are zero-filled and scored too, except for gaps around outlier dates. A series that stops
    selling is scored against its earlier baseline.

    ``thin_week`` flags weeks with low volume across all series, whether from a real drop or late
    reporting; they are downweighted in the fit. Before the first full week and on outlier dates
    there is no trend, so the expected amount is the series' share of the reported total.

    ``score`` is in standard deviations after the variance-stabilizing Anscombe transform. A series
    that is overdispersed relative to its order sizes is scaled by its own standard deviation.
    """
    market = (
        weekly_df.groupBy("week").agg(F.sum("ordinary"), F.sum("squares")).collect()
    )
    totals = {week: ordinary for week, ordinary, _ in market} or {0: 1}
    order_size = max(sum(squares for _, _, squares in market) / sum(totals.values()), 1)
    calendar = _build_calendar(totals)
    weights = period_weights(totals)
    trend_weeks = calendar[
        calendar >= min(week for week, weight in weights.items() if weight == 1)
    ]
    baseline = fit_seasonal_trend(totals, _week_of_year, 365.25 / 7)(
        trend_weeks.tolist()
    )

    series_window = Window.partitionBy(*keys)
    last_sale = F.max(F.when(F.col("amount") > 0, F.col("week"))).over(series_window)
    filled_df = _fill_gaps(weekly_df, keys, calendar).withColumns(
        {
            "_market": _lookup_by_week(
                totals | dict(zip(trend_weeks.tolist(), baseline))
            ),
            "_trust": _lookup_by_week(dict.fromkeys(calendar.tolist(), 0) | weights),
            "_until": F.greatest(
                last_sale, F.min("week").over(series_window) + MIN_FIT_WEEKS
            ),
        }
    )

    def weighted_sum(sql: str) -> Column:
        return F.sum(F.expr(f"if(week <= _until, _trust * {sql}, 0)")).over(
            series_window
        )

    def residual_sql(column: str) -> str:
        offset = f"{order_size * 3 / 8}D"
        return f"2 * (sqrt({column} + {offset}) - sqrt(expected + {offset})) / sqrt({order_size}D)"

    share = weighted_sum("ordinary") / weighted_sum("_market")
    drift = weighted_sum("ordinary * _time") / weighted_sum(
        "_market * (_time * _time + 1)"
    )
    stddev = F.sqrt(
        weighted_sum(f"pow({residual_sql('ordinary')}, 2)") / weighted_sum("1")
    )
    mean_week = weighted_sum("_market * week") / weighted_sum("_market")
    return (
        filled_df.withColumn("_time", F.least("week", "_until") - mean_week)
        .withColumn(
            "_share", F.greatest(share + drift * F.col("_time"), share * MIN_SHARE)
        )
        .withColumn("expected", F.expr("_share * _market"))
        .withColumn(
            "score", F.expr(residual_sql("amount")) / F.greatest(stddev, F.lit(1.0))
        )
        .selectExpr(
            *keys, "week", "amount", "expected", "score", "_trust < 1 AS thin_week"
        )
    )


def _build_calendar(totals: Mapping[int, float]) -> np.ndarray:
    """Split at long gaps and return the complete week range of segments with a full-weight week."""
    weights = period_weights(totals)
    weeks = np.array(list(weights))
    segments = np.split(weeks, np.flatnonzero(np.diff(weeks) > MAX_GAP_WEEKS) + 1)
    valid = [
        segment for segment in segments if any(weights[week] == 1 for week in segment)
    ]
    return np.concatenate([np.arange(segment[0], segment[-1] + 1) for segment in valid])


def _lookup_by_week(by_week: Mapping[int, float]) -> Column:
    """Look up each row's ``week``, which must be a key of ``by_week``."""
    weeks = np.array(list(by_week), np.int32)
    values = np.array(list(by_week.values()), float)
    return F.map_from_arrays(F.lit(weeks), F.lit(values))[F.col("week")]


def _fill_gaps(
    weekly_df: DataFrame, keys: Sequence[str], calendar: np.ndarray
) -> DataFrame:
    """Add a zero-filled row for each calendar week missing after a series' first week."""
    weeks = F.lit(calendar.astype(np.int32))
    position = F.nullifzero(F.array_position(weeks, F.col("week")).cast("int"))
    window = Window.partitionBy(*keys).orderBy("_place")
    weeks_to_next = F.lead("_place", default=len(calendar) + 1).over(window) - F.col(
        "_place"
    )
    return (
        weekly_df.withColumn("_place", position)
        .withColumn(
            "_weeks",
            F.coalesce(F.slice(weeks, "_place", weeks_to_next), F.array("week")),
        )
        .selectExpr(*keys, "amount", "ordinary", "posexplode(_weeks) AS (_gap, week)")
        .withColumns(
            {
                name: F.expr(f"if(_gap = 0, {name}, 0)")
                for name in ("amount", "ordinary")
            }
        )
    )


def _week_of_year(week: int) -> int:
    return min((_EPOCH_MONDAY + dt.timedelta(weeks=week)).isocalendar().week, 52)


def find_top_contributors(
    df: DataFrame, anomalies: DataFrame, keys: Sequence[str], member_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` contributors to each anomalous week, as an array in ``member_col``.

    ``df`` has the series ``keys``, ``week``, ``amount`` and ``member_col``. A member's contribution
    is its deviation from its usual share of the ``expected`` amount, so a member with no sales can
    explain a drop. ``anomalies`` is a materialized subset of ``score_weekly_anomalies`` output.
    """
    # The collected list is bounded: a series has at most one anomaly per calendar week.
    by_series = anomalies.groupBy(*keys).agg(
        F.collect_list(F.struct("week", "expected", "score")).alias("_cases")
    )
    affected_df = lookup(
        df, by_series.selectExpr(*keys, "_cases.week AS _weeks"), keys, "inner"
    )
    sales = materialize(
        affected_df.groupBy(
            *keys,
            member_col,
            F.expr("if(array_contains(_weeks, week), week, NULL)").alias("week"),
        ).agg(F.sum("amount").alias("amount"))
    )
    member_totals = sales.groupBy(*keys, member_col).agg(
        F.sum("amount").alias("_usual")
    )
    totals = by_series.join(
        sales.groupBy(*keys).agg(F.sum("amount").alias("_all")), list(keys)
    )
    candidates = lookup(
        member_totals, totals, keys, "inner", sample_from=sales
    ).selectExpr(*keys, member_col, "_usual / _all AS _share", "inline(_cases)")
    contributions = (
        join_on(
            candidates.where(F.isnotnull(member_col)),
            sales,
            [*keys, member_col, "week"],
        )
        .withColumn(
            "_part", F.expr("sign(score) * (coalesce(amount, 0) - _share * expected)")
        )
        .where("_part > 0")
    )
    ranked = top_n_per_group(
        contributions, [*keys, "week"], "_part", member_col, n, rank="_place"
    )
    top_members = F.sort_array(F.collect_list(F.struct("_place", member_col)))[
        member_col
    ]
    return ranked.groupBy(*keys, "week").agg(top_members.alias(member_col))
