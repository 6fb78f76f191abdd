"""Tests for stores, the catalog, CSV parsing, JDBC sources and incremental extracts."""

import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from starmart import Store
from starmart.plans.extracts import WATERMARKS, copy_above_mark, copy_with_lookback
from starmart.sources.catalog import CatalogLayers
from starmart.sources.csv import parse_lines
from starmart.sources.jdbc import Database
from starmart.sources.parquet import sql_on_path
from starmart.specs import RAW
from starmart.workspace import is_small, materialize, shared_folder
from tests.support import bag, table


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.save({"numbers": spark.range(3)}, step=1)
    with pytest.raises(PySparkException):
        store.save(
            {
                "other": spark.range(1),
                "numbers": spark.range(9).selectExpr("1 div (id - 5) AS id"),
            }
        )

    reopened = Store(spark, str(tmp_path))
    assert (list(reopened.current.tables), reopened.current.notes) == (
        ["numbers"],
        {"step": 1},
    )
    assert reopened.read("numbers").count() == 3


def test_table_can_be_overwritten_by_query_that_reads_it(spark):
    store = Store(spark)
    store.save({"numbers": spark.range(2)})
    store.save({"numbers": store.read("numbers").selectExpr("id + 10 AS id")})
    assert bag(store.read("numbers")) == bag([(10,), (11,)])
    assert bag(store.scan(store.snapshot(1).tables["numbers"])) == bag([(0,), (1,)])


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    first.publish({}, writer=1)
    with pytest.raises(FileExistsError):
        second.publish({}, writer=2)


def test_compaction_preserves_rows_and_leaves_appended_folders_unreferenced(spark):
    store = Store(spark)
    for n in range(2):
        store.publish({"log": store.append("log", spark.range(n, n + 1))})
    with pytest.raises(ValueError, match="cannot append"):
        store.append("log", spark.range(1).toDF("other"))
    appended_folders = sorted(store.current.tables["log"].folders.values())
    assert store.unused_folders(oldest_kept=2) == []

    store.compact("log")
    store.publish({"log": store.append("log", spark.range(2, 3))})
    assert bag(store.read("log")) == bag([(0,), (1,), (2,)])
    assert store.unused_folders(oldest_kept=2) == []
    assert store.unused_folders(oldest_kept=3) == appended_folders


def test_catalog_reflects_data_schema_and_partitioning_changes(spark, tmp_path):
    store = Store(spark, str(tmp_path / "it's a lake"))
    layers = CatalogLayers(store)
    for df in (spark.range(1), spark.range(2), spark.range(3).toDF("renamed")):
        store.save({"curated.t": df})
        layers.register("curated.t")
        assert layers.table("curated.t").columns == df.columns
        assert bag(layers.table("curated.t")) == bag(df)
    folder = store.current.tables["curated.t"].folder
    assert (
        sql_on_path(spark, folder, "SELECT max(renamed) FROM {files}").first()[0] == 2
    )

    store.publish(
        {"curated.t": store.write_partitions("curated.t", spark.range(2), "id - 1")}
    )
    layers.register("curated.t")
    assert bag(layers.table("curated.t")) == bag([(0, -1), (1, 0)])


def test_catalog_never_drops_managed_table(spark):
    store = Store(spark)
    layers = CatalogLayers(store)
    spark.range(4).write.saveAsTable(layers.qualify("curated.mine"))
    with pytest.raises(ValueError, match="not an external table"):
        layers.unregister("curated.mine")
    with pytest.raises(ValueError, match="prefix"):
        CatalogLayers(store, "no spaces")


def test_materialize_writes_to_shared_folder(spark, large):
    df = materialize(spark.range(3))
    assert all(
        shared_folder(spark).removeprefix("file:") in path for path in df.inputFiles()
    )
    assert (
        is_small(df)
        and not is_small(spark.range(10**9))
        and not is_small(large.range(1))
    )


def reference_split_line(line: str) -> list[str] | None:
    fields, rest = [], line + ","
    while rest:
        if not rest.startswith('"'):
            field, _, rest = rest.partition(",")
        else:
            field, rest = "", rest[1:]
            while not rest.startswith('",'):
                if not rest or (rest[0] == '"' and not rest.startswith('""')):
                    return None
                field = field + rest[0]
                rest = rest[2 if rest[0] == '"' else 1 :]
            rest = rest[2:]
        fields.append(field)
    return fields


def test_csv_parsing_matches_reference_parser(spark):
    # Build synthetic lines from random tokens, chosen so that most lines are malformed.
    rng = random.Random(0)
    tokens = ['"', '""', ",", ",", ",", "1", "-", " ", "é", "\\", '"a,b"', "\r"]
    lines = {"".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(6000)}
    lines.add('"' + 'long ""name"", ' * 5000 + '",1,x')

    def get_expected_row(line: str) -> tuple:
        fields = reference_split_line(line)
        if fields is None or len(fields) != 3:
            return line, "bad_shape"
        if not re.fullmatch(r"([+-]?[0-9]+)?", fields[1]):
            return line, "bad_number"
        return (
            line,
            fields[0] or None,
            int(fields[1]) if fields[1] else None,
            fields[2] or None,
        )

    lines_df = table(spark, "line_text STRING", [(line,) for line in lines])
    parsed = parse_lines(
        lines_df, StructType.fromDDL("a STRING, n INT, b STRING")
    ).collect()
    assert bag(
        (row[0], row.reason) if row.reason else row[:-1] for row in parsed
    ) == bag(map(get_expected_row, lines))


def test_jdbc_round_trip_is_lossless_and_overwrites_table(spark):
    database = Database.of_session(spark)
    rows = [
        (None, None),
        (-5, ""),
        (2**40, " padded\t"),
        (7, "é🚗" * 20_000),
        (7, "é"),
    ]
    database.replace_table("trip", table(spark, "k BIGINT, t STRING", [(1, "earlier")]))
    database.replace_table("trip", table(spark, "k BIGINT, t STRING", rows))
    assert bag(database.read_table(spark, "trip", split_by="k")) == bag(rows)


def test_jdbc_write_is_retried_when_rows_are_duplicated(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    modes = ["append"]

    def duplicate_first_write(writer, url, name, mode):
        original_jdbc(writer, url, name, mode)
        if modes:
            original_jdbc(writer, url, name, modes.pop())

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database = Database.of_session(spark)
    database.replace_table("doubled", spark.range(3))
    assert (
        not modes and database.read_table(spark, "doubled", split_by="id").count() == 3
    )


def test_extract_retry_after_failed_watermark_commit_is_idempotent(
    spark, tmp_path, monkeypatch
):
    source = table(
        spark, "code STRING, n INT", [("a", 1), (None, 1), ("a", 2), ("b", 2), ("b", 2)]
    )
    store = Store(spark, str(tmp_path))
    copy_above_mark(store, source.where("n = 1"), "code", run_no=1)

    def fail_publish(*_tables, **_metadata):
        raise ConnectionError

    monkeypatch.setattr(store, "publish", fail_publish)
    with pytest.raises(ConnectionError):
        copy_above_mark(store, source, "code", run_no=2)

    store = Store(spark, str(tmp_path))
    for run_no in (2, 2, 3):
        copy_above_mark(store, source, "code", run_no)
    assert bag(store.read(RAW)) == bag([("a", 1, 1), ("b", 2, 2), ("b", 2, 2)])
    assert bag(store.read(WATERMARKS)) == bag(
        [(1, None, "a"), (2, "a", "b"), (3, "b", "b")]
    )


def test_extract_captures_late_rows_within_lookback_window(spark):
    on_time_rows = [(1, 1), (2, 1), (3, 1), (None, 1)]
    late_rows = [(1, 2), (2, 2), (4, 2)]
    source = table(spark, "code INT, n INT", on_time_rows + late_rows)
    store = Store(spark)
    copy_with_lookback(store, source.where("n = 1"), "code", run_no=1, lookback=2)
    original_folder = store.current.tables[RAW].folders[1]
    for run_no in (2, 3):
        copy_with_lookback(store, source, "code", run_no, lookback=2)
        assert bag(store.read(RAW)) == bag([(1, 1), (2, 1), (3, 1), (2, 2), (4, 2)])
    assert store.current.tables[RAW].folders[1] == original_folder
    with pytest.raises(ValueError, match="rely on the partitions"):
        store.compact(RAW)
