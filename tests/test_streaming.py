"""Tests for exactly-once stream processing across failures, restarts and batch replays."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart import Star, Store
from starmart.sales.data import SCHEMAS
from starmart.sales.ingestion.csv_extracts import ingest_with_header_check
from starmart.sales.model import SOURCE_SCHEMA
from starmart.sales.streams.dashboards import DAILY_QUALITY, keep_daily_quality
from starmart.sources.csv import HeaderCheck
from starmart.specs import RAW
from starmart.streaming.ingest import HELD_LINES, LANDED_FILES, QUARANTINE, ingest_csv
from starmart.streaming.runner import read_parquet_stream
from starmart.streaming.tables import (
    stream_appends,
    stream_scd2_history,
    stream_star_loads,
    stream_totals,
)
from tests.support import bag, make_sale, table
from tests.tier_feed import COLUMNS, FEED, random_changes, replay_changes
from tests.till_star import THREE_LOADS, TILL_STAR, make_receipts, collect_takings

NOON = dt.datetime(2023, 9, 2, 12)
NEXT_DAY = dt.datetime(2023, 9, 3, 0, 30)


def crash_after(monkeypatch, target: object, method_name: str) -> None:
    """Patch a method to raise after it completes, before Spark can commit the micro-batch."""
    original = getattr(target, method_name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise ConnectionError

    monkeypatch.setattr(target, method_name, call_then_fail)


@pytest.fixture
def run_waves(spark, tmp_path, monkeypatch):
    """Return a runner that writes and streams each batch, failing after the first is published."""

    def run(schema: str, batches: list[list[tuple]], run_query) -> Store:
        landing_dir = str(tmp_path / "landing")
        location = str(tmp_path / "store")
        for index, batch in enumerate(batches):
            table(spark, schema, batch).write.parquet(f"{landing_dir}/{index}")
            if index == 0:
                failing_store = Store(spark, location)
                crash_after(monkeypatch, failing_store, "publish")
                with pytest.raises(StreamingQueryException):
                    run_query(
                        read_parquet_stream(spark, landing_dir, schema), failing_store
                    )
            else:
                run_query(
                    read_parquet_stream(spark, landing_dir, schema),
                    Store(spark, location),
                )
        return Store(spark, location)

    return run


def test_totals_count_each_batch_once(run_waves):
    def run_query(stream, store):
        stream_totals(stream, store, "totals", lambda batch: batch, {"n": F.sum})

    store = run_waves(
        "k STRING, n BIGINT",
        [[("a", 1), (None, 2), ("b", None)], [(None, 4)]],
        run_query,
    )
    assert bag(store.read("totals")) == bag([("a", 1), (None, 6), ("b", None)])


def test_quality_monitor_counts_all_late_arriving_rows(run_waves):
    before_1970 = dt.datetime(1950, 1, 1)
    next_year = NOON.replace(year=2024)
    batches = [
        [
            *[make_sale(received_at=NOON)] * 19,
            make_sale(received_at=next_year, revenue=-1, sale_day=0),
        ],
        [make_sale(received_at=NOON, branch_id=" "), make_sale(received_at=NEXT_DAY)],
        [make_sale(received_at=before_1970)],
    ]
    store = run_waves(SCHEMAS["raw_sales"], batches, keep_daily_quality)
    assert bag(store.read(DAILY_QUALITY)) == bag(
        [
            (before_1970.date(), 1, 0, 0, 0, 0, False),
            (NOON.date(), 20, 1, 0, 0, 1, False),
            (NEXT_DAY.date(), 1, 0, 0, 0, 0, False),
            (next_year.date(), 1, 0, 1, 1, 1, True),
        ]
    )


def test_appends_deduplicate_across_batches_and_evict_old_state(run_waves):
    def run_query(stream, store):
        stream_appends(stream, store, "rows", "at", {}, drop_copies=True)

    first = (None, NOON)
    second = ("b", NOON)
    third = (None, NEXT_DAY)
    store = run_waves(
        "k STRING, at TIMESTAMP_NTZ",
        [[first, first], [second], [first, second, third]],
        run_query,
    )
    assert bag(store.read("rows")) == bag([first, second, third])
    assert bag(store.read("rows_last_instant")) == bag([third])


def test_appends_keep_duplicates_by_default(run_waves):
    def run_query(stream, store):
        stream_appends(stream, store, "rows", "at", {"hour": "hour(at)"})

    store = run_waves("at TIMESTAMP_NTZ", [[(NOON,)], [(NOON,)]], run_query)
    assert bag(store.read("rows")) == bag([(NOON, 12)] * 2)


def test_late_changes_are_merged_into_scd2_history(run_waves):
    changes = random_changes(seed=6)
    batches = [
        [change for change in changes if change[-1] == load_no] for load_no in (3, 1, 2)
    ]
    store = run_waves(
        COLUMNS,
        batches,
        lambda stream, store: stream_scd2_history(stream, store, "history", FEED),
    )
    assert bag(store.read("history").drop("is_current")) == bag(replay_changes(changes))


def test_unaffected_scd2_partitions_are_not_rewritten(run_waves):
    changes = [
        ("a", NOON.replace(year=2015 + 2 * n), n, "U", f"tier {n}", 1) for n in range(4)
    ]
    batches = [changes[:3], changes[3:]]
    store = run_waves(
        COLUMNS,
        batches,
        lambda stream, sink: stream_scd2_history(stream, sink, "past", FEED),
    )
    first, second = (
        set(store.snapshot(n).tables["past"].folders.values()) for n in (1, 2)
    )
    assert (len(first), len(first & second)) == (3, 2)
    assert bag(store.read("past").drop("is_current")) == bag(replay_changes(changes))


def test_load_split_across_micro_batches_is_stored_in_full(
    spark, tmp_path, monkeypatch
):
    landing_dir = str(tmp_path / "landing")
    location = str(tmp_path / "star")

    def run_query(star: Star, *rows: tuple) -> None:
        if rows:
            make_receipts(spark, *rows).write.mode("append").parquet(landing_dir)
        stream_star_loads(
            read_parquet_stream(spark, landing_dir, make_receipts(spark).schema), star
        )

    failing_star = Star(spark, TILL_STAR, location)
    run_query(
        failing_star, ("a", "T", 1, 1, 1), ("a", "T", 2, 2, 1), ("a", "New", 2, 4, 2)
    )
    crash_after(monkeypatch, failing_star, "load_dimensions")
    with pytest.raises(StreamingQueryException):
        run_query(
            failing_star,
            ("a", "T", 1, 10, 1),
            ("a", "T", 2, 20, 1),
            ("b", "U", 1, 8, 3),
        )

    star = Star(spark, TILL_STAR, location)
    run_query(star)
    expected = [("a", "New", 1, 11), ("a", "New", 2, 4), ("b", "U", 1, 8)]
    assert collect_takings(star.current()) == bag(expected)
    with pytest.raises(
        StreamingQueryException, match="load 0 is not among the finished"
    ):
        run_query(star, ("a", "T", 1, 1, 0))


def test_star_load_is_idempotent_on_micro_batch_replay(spark, tmp_path, monkeypatch):
    df = make_receipts(spark, *THREE_LOADS).drop("load_no")
    landing_dir = str(tmp_path / "landing")
    df.write.parquet(landing_dir)
    failing_star = Star(spark, TILL_STAR, str(tmp_path / "star"))
    crash_after(monkeypatch, failing_star, "load_fact")
    with pytest.raises(StreamingQueryException):
        stream_star_loads(
            read_parquet_stream(spark, landing_dir, df.schema), failing_star
        )

    star = Star(spark, TILL_STAR, str(tmp_path / "star"))
    stream_star_loads(read_parquet_stream(spark, landing_dir, df.schema), star)
    assert star.log.finished == [1]
    assert collect_takings(star.current()) == collect_takings(failing_star.current())


def land_extract(path: Path, header: str, lines: list[str]) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("\r\n".join([header, *lines]).encode())


def test_csv_ingest_processes_each_line_exactly_once(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    landing_dir = tmp_path / "landing"
    location = str(tmp_path / "raw")

    def make_line(revenue: object) -> str:
        return f'B1,D1,Avr-M1,{revenue},1,DT01,31,2,2023,North,"Alpha, ""A""",Avrenna'

    # The malformed lines are synthetic test data.
    header = ",".join(SOURCE_SCHEMA.names)
    malformed = [make_line("ten"), make_line(1) + ",extra", "\t"]
    land_extract(
        landing_dir / "split.csv",
        header,
        [*map(make_line, range(100)), header, "", "  ", *malformed],
    )
    land_extract(landing_dir / "only header.csv", header, [])
    failing_store = Store(session, location)
    crash_after(monkeypatch, failing_store, "publish")
    with pytest.raises(StreamingQueryException):
        ingest_csv(failing_store, str(landing_dir), SOURCE_SCHEMA)

    land_extract(landing_dir / "odd header.csv", make_line(-1), [make_line(100)])
    store = Store(session, location)
    for _ in range(2):
        ingest_csv(store, str(landing_dir), SOURCE_SCHEMA)

    assert bag(store.read(RAW).select("revenue", "dealer_name")) == bag(
        (n, 'Alpha, "A"') for n in range(101)
    )
    assert bag(store.read(QUARANTINE).select("line_text", "reason")) == bag(
        zip(
            [header, *malformed], ["bad_number", "bad_number", "bad_shape", "bad_shape"]
        )
    )
    assert bag(store.read(LANDED_FILES).select("load_no", "line_count")) == bag(
        [(1, 107), (1, 1), (2, 2)]
    )


def test_header_validation_holds_files_with_mismatched_columns(spark, tmp_path):
    expected_by_header = {
        '\ufeffA, "Bee" ': ("ok", None),
        "b,a": ("reordered", 1),
        "a": ("missing", 2),
        "a,b,c": ("extra", 3),
        "7,8": ("no_header", 1),
    }
    for index, header in enumerate(expected_by_header):
        land_extract(tmp_path / f"{index}.csv", header, [f"{index},2", " ", "x,2"])
    store = Store(spark)
    schema = StructType.fromDDL("a INT, b INT")
    ingest_csv(store, str(tmp_path), schema, headers=HeaderCheck({"Bee": "b"}))

    files_df = store.read(LANDED_FILES).select(
        "verdict", "first_mismatch", "data_lines"
    )
    assert bag(files_df) == bag(
        (*expected, 2) for expected in expected_by_header.values()
    )
    assert bag(store.read(RAW).select("a", "b")) == bag([(0, 2)])
    assert (store.read(QUARANTINE).count(), store.read(HELD_LINES).count()) == (1, 8)


def test_large_archived_extract_is_reported_as_one_file_and_ingested_once(
    spark, tmp_path
):
    lines = [
        ",".join(SOURCE_SCHEMA.names),
        *["B,D,M,1,1,DT,1,1,2023,,,"] * 4999,
        "damaged",
    ]
    lines_df = table(
        spark, SCHEMAS["extract_lines"], ((7, *line) for line in enumerate(lines, 1))
    )
    for _ in range(2):
        assert bag(ingest_with_header_check(lines_df, str(tmp_path))) == bag(
            [(7, "ok", None, 5000, 0)]
        )
    store = Store(spark, str(tmp_path))
    assert bag(store.read(LANDED_FILES).select("file_id", "line_count")) == bag(
        [(7, 5001)]
    )
    assert bag(store.read(QUARANTINE).select("file_id", "line_text")) == bag(
        [(7, "damaged")]
    )
