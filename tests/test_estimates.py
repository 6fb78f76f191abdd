"""Tests for approximate and ML jobs, validated against exact results or holdout data."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from starmart import sales
from starmart.operators.departures import score_weekly_anomalies
from starmart.operators.forecasts import forecast_months
from tests.support import bag, table, connect_duckdb

DATED_SALES_SQL = """(SELECT * FROM (SELECT *, try(make_date(sale_year, sale_month, sale_day)) AS sale_date
                           FROM raw_sales WHERE sale_year BETWEEN 1900 AND 2099)
            WHERE sale_date IS NOT NULL)"""


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def db(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


def copy_with_sales(source_dir, target_dir, query: str) -> str:
    """Copy the branch regions, write ``query`` as the raw sales, and return the target path."""
    with connect_duckdb(source_dir) as connection:
        connection.sql(query).write_parquet(str(target_dir / "raw_sales.parquet"))
        connection.table("branch_regions").write_parquet(
            str(target_dir / "branch_regions.parquet")
        )
    return str(target_dir)


def test_branch_estimates_are_within_five_percent_at_every_grain(spark, data_dir, db):
    exact_counts = db.sql(f"""
        SELECT product_name, sale_year, sale_month, count(*), count(DISTINCT branch_id)
        FROM {DATED_SALES_SQL} WHERE branch_id IS NOT NULL
        GROUP BY product_name, ROLLUP (sale_year, sale_month)""").fetchall()
    rows = sales.approx_active_branches(spark, data_dir).collect()
    rows_by_key = {
        (row.product_name, row.sale_year, row.sale_month): row for row in rows
    }

    assert len(rows) == len(exact_counts)
    for product, year, month, sale_rows, branch_count in exact_counts:
        row = rows_by_key[product, year, month]
        assert row.grain == ("month" if month else "year" if year else "all")
        assert row.sale_rows == sale_rows
        assert row.branches_estimate >= 1
        assert abs(row.branches_estimate - branch_count) <= max(0.05 * branch_count, 2)


def test_price_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, data_dir, db
):
    prices_sql = (
        "list(revenue / units_sold) FROM raw_sales WHERE revenue > 0 AND units_sold > 0"
    )
    groups = db.sql(
        f"SELECT grouping(product_name), product_name, {prices_sql} GROUP BY ROLLUP (2)"
    )
    prices = {
        (bool(total), name): np.array(values)
        for total, name, values in groups.fetchall()
    }
    rows = sales.approx_price_quantiles(spark, data_dir).collect()

    assert len(rows) == len(prices)
    for is_total, product, sale_rows, *quantiles in rows:
        group_prices = prices[is_total, product]
        assert sale_rows == len(group_prices)
        assert quantiles == sorted(quantiles)
        for probability, price in zip((0.25, 0.5, 0.75, 0.99), quantiles):
            assert price in group_prices
            assert (group_prices <= price).mean() >= probability - 0.01
            assert (group_prices < price).mean() <= probability + 0.01


def test_sample_covers_all_strata_and_preserves_dealer_and_load_distributions(
    spark, data_dir, db
):
    population = db.sql("SELECT * FROM raw_sales").fetchall()
    stratum_sizes = dict(
        db.sql(
            "SELECT (product_name, sale_year), count(*) FROM raw_sales GROUP BY 1"
        ).fetchall()
    )
    sample = sales.dashboard_sample(spark, data_dir).collect()

    assert bag(row[:-2] for row in sample) <= bag(population)
    sample_sizes = Counter((row.product_name, row.sale_year) for row in sample)
    assert sample_sizes == {
        stratum: math.ceil(n / 100) for stratum, n in stratum_sizes.items()
    }
    for row in sample:
        stratum = row.product_name, row.sale_year
        assert (row.stratum_rows, row.sample_weight) == (
            stratum_sizes[stratum],
            stratum_sizes[stratum] / sample_sizes[stratum],
        )
    for column in ("dealer_id", "load_no"):
        weights = Counter()
        for row in sample:
            weights[row[column]] += row.sample_weight
        for value, count in db.sql(
            f"SELECT {column}, count(*) FROM raw_sales GROUP BY 1"
        ).fetchall():
            assert abs(weights[value] - count) / len(population) <= 3 / math.sqrt(
                len(sample)
            )


def test_forecast_beats_trailing_12_month_mean(spark, data_dir, db):
    expected = db.sql(f"""
        SELECT product_name, month_start,
               coalesce(sum(units_sold) FILTER (date_trunc('month', sale_date) = month_start), 0),
               coalesce(sum(units_sold)
                        FILTER (sale_date BETWEEN '2023-10-01' AND '2024-09-30'), 0) / 12
        FROM (SELECT *, make_date(2024, unnest([10, 11, 12]), 1) AS month_start FROM {DATED_SALES_SQL})
        WHERE product_name IS NOT NULL
        GROUP BY ALL HAVING min(sale_date) < '2024-10-01'""").fetchall()
    (training_rows,) = db.sql(
        f"SELECT count(*) FROM {DATED_SALES_SQL} WHERE sale_date < '2024-10-01'"
    ).fetchall()[0]
    rows = sales.monthly_units_forecast(spark, data_dir).collect()

    assert bag(row[:4] for row in rows) == bag(expected)
    assert all(0 <= row.forecast_units < math.inf for row in rows)
    error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    baseline_error = sum(abs(row.baseline_units - row.actual_units) for row in rows)
    assert error <= (0.9 if training_rows >= 100_000 else 1.5) * baseline_error


def test_revenue_estimates_halve_median_price_baseline_error(spark, data_dir, db):
    sales_sql = f"FROM {DATED_SALES_SQL} WHERE units_sold > 0"
    holdout_rows = db.sql(f"""
        SELECT branch_id, dealer_id, model_id, date_id, sale_date, units_sold, revenue
        {sales_sql} AND sale_date >= '2024-07-01'""").fetchall()
    (median_price,) = db.sql(
        f"SELECT median(revenue / units_sold) {sales_sql} AND revenue > 0 AND sale_date < '2024-07-01'"
    ).fetchall()[0]
    rows = sales.revenue_estimates(spark, data_dir).collect()

    assert bag(row[:-1] for row in rows) == bag(holdout_rows)
    assert all(0 < row.estimated_revenue < math.inf for row in rows)
    labeled = [row for row in rows if (row.revenue or 0) > 0]
    error = np.median([abs(row.estimated_revenue / row.revenue - 1) for row in labeled])
    baseline = np.median(
        [abs(row.units_sold * median_price / row.revenue - 1) for row in labeled]
    )
    assert error <= baseline / 2


def test_five_segments_explain_half_of_the_variance(spark, data_dir, db):
    expected = db.sql("""
        SELECT branch_id, ln(count(*)) AS log_rows, avg(ln(revenue / units_sold)) AS mean_log_price,
               avg(ln(units_sold)) AS mean_log_units
        FROM raw_sales WHERE branch_id IS NOT NULL AND revenue > 0 AND units_sold > 0
        GROUP BY branch_id ORDER BY branch_id""").df()
    actual = sales.branch_segments(spark, data_dir).orderBy("branch_id").toPandas()

    pd.testing.assert_frame_equal(actual.drop(columns="segment"), expected)
    assert set(actual.segment) == set(range(5))
    features = expected.drop(columns="branch_id")
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(actual.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= (scaled**2).to_numpy().sum() / 2


def test_suggestions_are_new_models_and_beat_popularity_baseline(spark, data_dir, db):
    def fetch_pairs(date_operator: str) -> set[tuple[str, str]]:
        return set(db.sql(f"""
            SELECT DISTINCT branch_id, model_id FROM {DATED_SALES_SQL}
            WHERE units_sold > 0 AND branch_id IS NOT NULL AND model_id IS NOT NULL
              AND sale_date {date_operator} '2024-07-01'""").fetchall())

    train = fetch_pairs("<")
    holdout = fetch_pairs(">=")
    branches_per_model = Counter(m for _, m in train)
    models_per_branch = Counter(b for b, _ in train)
    rows = sales.branch_model_suggestions(spark, data_dir).collect()
    suggested = {(row.branch_id, row.model_id) for row in rows}

    assert bag(row[:2] for row in rows) == bag(
        (branch, rank + 1)
        for branch, model_count in models_per_branch.items()
        for rank in range(min(5, len(branches_per_model) - model_count))
    )
    assert len(suggested) == len(rows) and not suggested & train
    assert {model for _, model in suggested} <= branches_per_model.keys()
    ranked_models = sorted(
        branches_per_model, key=lambda model: (-branches_per_model[model], model)
    )
    baseline = {
        pair
        for branch in models_per_branch
        for pair in [
            (branch, model) for model in ranked_models if (branch, model) not in train
        ][:5]
    }
    if len(train) >= 5_000:
        assert len(suggested & holdout) >= 1.2 * len(baseline & holdout)


def test_holdout_data_does_not_leak_into_predictions(spark, data_root, tmp_path):
    original_dir = str(data_root / "sf0.001")
    modified_dir = copy_with_sales(
        original_dir,
        tmp_path,
        """SELECT * REPLACE (if(sale_year = 2024 AND sale_month >= 7, 7, revenue) AS revenue,
                             if(sale_year = 2024 AND sale_month >= 10, units_sold * 3, units_sold)
                                 AS units_sold)
           FROM raw_sales""",
    )

    def collect_predictions(data_dir: str) -> list[float]:
        forecasts = sales.monthly_units_forecast(spark, data_dir).select(
            "forecast_units"
        )
        estimates = sales.revenue_estimates(spark, data_dir).where(
            "sale_date < '2024-10-01'"
        )
        return sorted(
            value
            for (value,) in forecasts.union(
                estimates.select("estimated_revenue")
            ).collect()
        )

    assert collect_predictions(modified_dir) == pytest.approx(
        collect_predictions(original_dir)
    )


def test_injected_spike_and_outage_are_flagged_with_contributors(
    spark, data_root, tmp_path
):
    original_dir = data_root / "sf0.1"
    with connect_duckdb(original_dir) as connection:
        dealer, main_branch = connection.sql("""
            SELECT dealer_id, mode(branch_id) FROM raw_sales
            GROUP BY dealer_id ORDER BY count(*) DESC LIMIT 1""").fetchall()[0]
    spike_week = dt.date(2023, 5, 8)
    outage_week = dt.date(2023, 9, 11)
    modified_dir = copy_with_sales(
        original_dir,
        tmp_path,
        f"""SELECT * EXCLUDE (sale_date) FROM {DATED_SALES_SQL}
            WHERE dealer_id != '{dealer}' OR date_trunc('week', sale_date) != '{outage_week}'
            UNION ALL BY NAME
            SELECT 'RUSH' AS branch_id, '{dealer}' AS dealer_id, 'New-M1' AS model_id,
                   2 AS units_sold, 9 AS sale_day, 5 AS sale_month, 2023 AS sale_year
            FROM range(300)""",
    )
    rows = sales.unusual_sales_periods(spark, modified_dir).collect()
    flagged = {row.week_start: row for row in rows if row.subject_id == dealer}

    assert flagged[spike_week].direction == "high"
    assert (flagged[spike_week].branch_ids[0], flagged[spike_week].model_ids[0]) == (
        "RUSH",
        "New-M1",
    )
    assert (flagged[outage_week].direction, flagged[outage_week].units_sold) == (
        "low",
        0,
    )
    assert main_branch in flagged[outage_week].branch_ids
    assert len(flagged) <= 15
    assert {row.scope for row in rows} == {"region", "dealer"}


def test_recent_sales_drop_and_inactive_dealer_are_flagged(spark):
    start = 105_400
    weeks = range(start, start + 150)
    data = [
        (name, week, 10 if week in weeks[-4:] else 100)
        for name in "abcdef"
        for week in weeks
    ]
    data += [("stops", week, 100) for week in weeks[:110]]
    data += [("a", start - 3000, 1), ("stray", start + 3000, 1), ("rare", start + 5, 3)]
    weekly_df = table(spark, "dealer STRING, week INT, amount BIGINT", data)
    weekly_df = weekly_df.selectExpr("*", "amount AS ordinary", "amount AS squares")

    rows = score_weekly_anomalies(weekly_df, ["dealer"]).collect()
    assert len(rows) == 7 * 150 + 145 + 2
    assert {(row.dealer, row.week) for row in rows if abs(row.score) >= 4} == {
        *((dealer, week) for dealer in "abcdef" for week in weeks[-4:]),
        *(("stops", week) for week in weeks[110:]),
    }
    assert {row.week for row in rows if row.thin_week} == {
        start - 3000,
        *weeks[-4:],
        start + 3000,
    }


@pytest.mark.parametrize("others_until", [2019, 2025])
def test_forecast_uses_old_history(spark, others_until):
    data = [
        (make, dt.date(year, month, 1), units, units)
        for make, units, end_year in (("old", 50, 2019), ("other", 200, others_until))
        for year in range(2016, end_year)
        for month in range(1, 13)
    ]
    monthly_df = table(
        spark, "make STRING, month_start DATE, amount BIGINT, ordinary BIGINT", data
    )
    forecasts = forecast_months(monthly_df, "make", dt.date(2024, 10, 1), 1)
    forecast = forecasts.where("make = 'old'").first().forecast
    assert forecast == pytest.approx(50) if others_until == 2019 else 0 < forecast < 1


def test_suggestions_ignore_sales_after_cutoff(spark, data_root, tmp_path):
    original_dir = str(data_root / "sf0.001")
    train_sql = f"SELECT * EXCLUDE (sale_date) FROM {DATED_SALES_SQL} WHERE sale_date < '2024-07-01'"
    holdout_sql = (
        f"SELECT * REPLACE (2025 AS sale_year, 'New-M1' AS model_id) FROM ({train_sql})"
    )
    modified_dir = copy_with_sales(
        original_dir, tmp_path, f"{train_sql} UNION ALL {holdout_sql}"
    )
    suggestions = [
        bag(sales.branch_model_suggestions(spark, x))
        for x in (original_dir, modified_dir)
    ]
    assert suggestions[0] == suggestions[1]
