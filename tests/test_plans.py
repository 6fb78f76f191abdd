"""Tests for column pruning, predicate pushdown and shuffle counts in report query plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from starmart import sales
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return lambda job: get_physical_plan(job(session, str(data_root / "sf0.001")))


def scanned_columns(plan: str, table: str) -> set[str]:
    schemas = re.findall(rf"{table}\.parquet.*ReadSchema: struct<(.*)>", plan)
    return {column.split(":")[0] for schema in schemas for column in schema.split(",")}


@pytest.mark.parametrize(
    ("job", "table", "columns"),
    [
        (
            sales.units_by_year_branch,
            "raw_sales",
            {"sale_year", "branch_name", "units_sold"},
        ),
        (
            sales.detect_branch_changes,
            "raw_sales",
            {"branch_id", "branch_name", "date_id"},
        ),
        (
            sales.top_models_per_family,
            "stored_facts",
            {"dim_mod_key", "revenue", "units_sold"},
        ),
        (sales.sales_performance, "stored_dealers", {"dim_dealer_key", "dealer_id"}),
    ],
)
def test_unused_columns_are_pruned(plan, job, table, columns):
    assert scanned_columns(plan(job), table) == columns


def test_filters_are_pushed_down(plan):
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(revenue,0\)", plan(sales.price_volume_split)
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (sales.cast_columns, 0),
        (sales.drop_resent_sales, 1),
        (sales.point_in_time_join, 2),
        (sales.column_profile, 2),
        (sales.sales_trend, 2),
        (sales.dealer_rolling_revenue, 2),
    ],
)
def test_plan_has_expected_shuffle_count(plan, job, shuffles):
    assert len(re.findall(r"\bExchange hashpartitioning", plan(job))) == shuffles


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (sales.sales_performance, "stored_facts"),
        (sales.drill_down_subtotals, "stored_facts"),
        (sales.tier_revenue_then_and_now, "raw_sales"),
        (sales.dashboard_cube, "raw_sales"),
    ],
)
def test_large_tables_are_scanned_once_and_preaggregated(
    large, data_root, monkeypatch, job, table
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(job(large, str(data_root / "sf0.001"))))
    nodes = [
        x
        for x in "".join(plans).splitlines()
        if not re.match(r"\W*(Project|Filter) ", x)
    ]
    (scan_index,) = (
        index for index, node in enumerate(nodes) if f"{table}.parquet" in node
    )
    assert re.search(r"HashAggregate.*partial_", nodes[scan_index - 1])
