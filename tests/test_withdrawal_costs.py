"""Test that the withdrawal report joins dimensions only to facts from the withdrawn load."""

from unittest.mock import patch

from starmart.operators.facts import StarTables
from starmart.sales import withdraw_bad_load
from starmart.sales.data import SCHEMAS
from tests.support import DEFAULT_SALE, bag, table


def test_joins_dimensions_only_to_withdrawn_facts(large, tmp_path):
    sales = [(None, 1), ("B0", 1), *((f"B{n}", 2) for n in range(20))]
    rows = [(DEFAULT_SALE | {"branch_id": x, "load_no": n}).values() for x, n in sales]
    table(large, SCHEMAS["raw_sales"], rows).write.parquet(
        f"{tmp_path}/raw_sales.parquet"
    )
    with patch.object(
        StarTables, "widen", autospec=True, side_effect=StarTables.widen
    ) as spy:
        report = withdraw_bad_load(large, str(tmp_path)).select("branch_id", "outcome")
    assert bag(report) == bag([(None, "removed"), ("B0", "superseded")])
    assert [call.kwargs["facts"].count() for call in spy.call_args_list] == [2, 1]
