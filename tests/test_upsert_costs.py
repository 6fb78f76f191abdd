"""Test that an upsert into a large table joins few rows beyond those it replaces."""

from unittest.mock import patch

from starmart.operators import merge
from starmart.workspace import materialize
from tests.support import bag


def test_most_unmatched_target_rows_skip_join(large):
    target = materialize(
        large.range(2000).selectExpr("nullif(id div 2, 0) AS k", "'old' AS v")
    )
    source = materialize(
        large.range(0, 1020, 20).selectExpr("nullif(id, 0) AS k", "'new' AS v")
    )
    with patch.object(merge, "lookup", wraps=merge.lookup) as lookup_spy:
        merged = merge.upsert(target, source, ["k"])
    assert bag(merged.select("v")) == {("old",): 1900, ("new",): 51}
    assert lookup_spy.call_args.args[0].count() < 400
