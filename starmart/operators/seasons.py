"""Trend and seasonality shared across many time series.

Most series are too sparse to estimate their own seasonality, so it is learned from their sum, the
*market*, which has one value per period regardless of data size. Each series is then fitted in
Spark as a time-varying share of the market curve.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np

# Periods below this fraction of the typical total are sparse and may be incompletely reported.
SPARSE_PERIOD_THRESHOLD = 0.25
# Lower bound on a declining series' predicted share, as a fraction of its mean.
MIN_SHARE = 0.1
# Ridge penalty on the market trend and seasonality; it only matters for short histories.
MARKET_PENALTY = 0.05
# Iteratively reweighted least squares: number of fits, and residual scale for downweighting.
ROBUST_FITS, USUAL_DEVIATION = 10, 0.25


def period_weights(totals: Mapping[int, float]) -> dict[int, float]:
    """Return a fit weight for each period with a positive total: 1, or much less if sparse.

    The typical total is the amount-weighted median, which is robust to outlier dates.
    """
    positive = {
        period: amount for period, amount in sorted(totals.items()) if amount > 0
    }
    if not positive:
        return {}
    amounts = np.sort(list(positive.values()))
    cutoff = (
        SPARSE_PERIOD_THRESHOLD
        * amounts[np.searchsorted(amounts.cumsum(), amounts.sum() / 2)]
    )
    return {
        period: float(min(amount / cutoff, 1) ** 4)
        for period, amount in positive.items()
    }


def fit_seasonal_trend(
    totals: Mapping[int, float],
    get_season: Callable[[int], int],
    periods_per_year: float,
) -> Callable[[Sequence[int]], np.ndarray]:
    """Fit an exponential trend with multiplicative seasonality and return a prediction function.

    The trend is extrapolated one year beyond the non-sparse periods, then held constant.
    """
    weights = period_weights(totals)
    if not weights:
        return lambda periods: np.zeros(len(periods))
    seasons = np.array(sorted({get_season(period) for period in weights}))
    complete = [period for period, weight in weights.items() if weight == 1]

    def build_design_matrix(periods: Sequence[int]) -> np.ndarray:
        clipped = np.clip(
            periods, complete[0] - periods_per_year, complete[-1] + periods_per_year
        )
        years = (clipped - np.mean(complete)) / periods_per_year
        season_dummies = (
            np.array([get_season(period) for period in periods])[:, None] == seasons
        )
        return np.column_stack([np.ones(len(periods)), years, season_dummies])

    x = build_design_matrix(list(weights))
    log_y = np.log([totals[period] for period in weights])
    penalty = np.diag([0] + [MARKET_PENALTY] * (x.shape[1] - 1))
    weighted_xt = base_weighted_xt = x.T * list(weights.values())
    for _ in range(ROBUST_FITS):
        coefficients = np.linalg.solve(weighted_xt @ x + penalty, weighted_xt @ log_y)
        weighted_xt = base_weighted_xt / (
            1 + ((log_y - x @ coefficients) / USUAL_DEVIATION) ** 2
        )
    return lambda periods: np.exp(build_design_matrix(periods) @ coefficients)
