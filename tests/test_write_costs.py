"""Test that large inputs are written to a few partitions without sorting."""

from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starmart import Star
from starmart.sources.store import Store
from starmart.workspace import materialize
from tests.support import bag
from tests.till_star import TILL_STAR, make_receipts, collect_takings


def test_replace_tail_avoids_partition_by_for_large_input(large, monkeypatch):
    store = Store(large)
    df = materialize(large.range(10))
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    store.publish({"t": store.replace_tail("t", df.where("id < 6"), F.col("id") < 3)})
    store.publish({"t": store.replace_tail("t", df.where("id > 7"), F.col("id") < 3)})
    assert len(store.current.tables["t"].folders) == 2
    assert bag(store.read("t")) == bag((n,) for n in (0, 1, 2, 8, 9))
    assert store.unused_folders(oldest_kept=2) == []


def test_large_batch_avoids_partitioned_write_by_load_no(large):
    star = Star(large, TILL_STAR)
    with patch.object(
        star.store, "write_partitions", wraps=star.store.write_partitions
    ) as spy:
        star.load(materialize(make_receipts(large, ("a", "T", 1, 10, 1))))
    assert "load_no" not in [call.args[2] for call in spy.call_args_list]
    assert collect_takings(star.registered()) == bag([("a", "T", 1, 10)])
