"""Tests for each sales job against its SQL definition on typical, edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart import sales
from starmart.sales.definitions import sql_definition
from tests.awkward_data import write_edge_case_data, write_empty
from tests.support import assert_matches_sql, get_physical_plan

FORBIDDEN_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def outcomes(request, spark, large, data_root, tmp_path_factory):
    """Yield the data path and a future per selected job. Small jobs run faster concurrently."""
    if request.param == "ordinary":
        session, data_dir = spark, str(data_root / "sf0.01")
    elif request.param == "awkward":
        session, data_dir = large, write_edge_case_data(
            data_root / "sf0.001", tmp_path_factory.mktemp("in")
        )
    else:
        session, data_dir = spark, write_empty(
            data_root / "sf0.001", tmp_path_factory.mktemp("in")
        )

    def run_job(name: str):
        result_df = getattr(sales, name)(session, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
        and item.callspec.params["outcomes"] == request.param
    ]
    pool = ThreadPoolExecutor(8)
    yield data_dir, {
        name: pool.submit(run_job, name) for name in reversed(selected_jobs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sales.__all__)
def test_job_matches_sql_and_avoids_python_udfs_and_cross_joins(outcomes, name):
    data_dir, futures = outcomes
    plan, result = futures[name].result()
    assert not re.search(FORBIDDEN_PLAN_PATTERN, plan)
    if sql := sql_definition(getattr(sales, name)):
        assert_matches_sql(result, sql, data_dir)


def test_branch_report_is_sorted_by_year_then_units_descending(spark, data_root):
    report = sales.units_by_year_branch(spark, str(data_root / "sf0.01")).collect()
    sort_keys = [
        (year is not None, year, units is None, -(units or 0))
        for year, _, units in report
    ]
    assert sort_keys == sorted(sort_keys)
