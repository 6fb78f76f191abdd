"""Test that a cube sizes its distinct-count shuffle to the volume of expanded rows."""

import re

from starmart.operators import cubes
from starmart.workspace import materialize
from tests.support import bag


def test_distinct_count_partitions_scale_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(cubes, "COPIED_BYTES_PER_TASK", 20_000, raising=False)
    df = materialize(
        spark.range(100_000).selectExpr("id % 2 AS a", "id AS who", "1 AS n")
    )
    cube = cubes.cube_with_distinct_counts(df, {"a": "by_a"}, ["n"], {"members": "who"})
    plan = cube._jdf.queryExecution().executedPlan().toString()
    (num_partitions,) = re.findall(
        r"hashpartitioning\(who#\w+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert int(num_partitions) > 30
    expected_groups = [(True, a, 50_000, 50_000) for a in (0, 1)]
    assert bag(cube) == bag([*expected_groups, (False, None, 100_000, 100_000)])
