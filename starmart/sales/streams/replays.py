"""Streaming jobs that incrementally update tables as sales and dealer changes arrive.

Each job replays its input into a landing directory in batches. The stream stops after each batch
and resumes from its checkpoint, simulating a scheduler that starts it every few minutes.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.star import Star
from starmart.sales.data import raw_sales, read_table
from starmart.sales.ingestion.csv_extracts import ingest_extracts
from starmart.sales.model import DEALER_FEED, SALES_STAR, SOURCE_COLUMNS, WIDE_COLUMNS
from starmart.sales.streams.dashboards import (
    DAILY_QUALITY,
    DAILY_SALES,
    INPUT_COLUMNS,
    REGIONAL_WINDOWS,
    keep_daily_quality,
    update_daily_sales,
    update_regional_windows,
)
from starmart.sources.store import Store
from starmart.specs import RAW
from starmart.streaming.replay import land_in_batches, write_csv_files
from starmart.streaming.runner import read_parquet_stream
from starmart.streaming.tables import (
    stream_appends,
    stream_scd2_history,
    stream_star_loads,
)

REPLAY_BATCHES = 3


def _replay_as_stream(
    df: DataFrame, store: Store, order_by: Column
) -> Iterator[DataFrame]:
    """Land ``df`` in batches ordered by ``order_by``, yielding a file stream after each batch."""
    landing_dir = f"{store.location}/landing"
    for _ in land_in_batches(df, landing_dir, order_by, REPLAY_BATCHES):
        yield read_parquet_stream(df.sparkSession, landing_dir, df.schema)


def _replay_in_arrival_order(sales: DataFrame, store: Store) -> Iterator[DataFrame]:
    return _replay_as_stream(sales, store, F.unix_date(F.to_date("received_at")))


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append each new CSV extract to the raw layer once, and return the raw rows with file IDs."""
    store = Store(spark, location)
    landing_dir = f"{store.location}/landing"
    lines = read_table(spark, data_dir, "extract_lines")
    for _ in land_in_batches(
        lines, landing_dir, F.col("file_id"), REPLAY_BATCHES, write_csv_files
    ):
        ingest_extracts(store, landing_dir)
    return store.read(RAW).select("file_id", *SOURCE_COLUMNS)


def stream_star_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Load raw files into the star schema as they arrive, and return the denormalized facts."""
    star = Star(spark, SALES_STAR, location, prefix)
    for stream in _replay_as_stream(
        raw_sales(spark, data_dir), star.store, F.col("load_no")
    ):
        stream_star_loads(stream, star)
    return star.current().widen().select(*WIDE_COLUMNS)


def stream_conform_once(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    deduplicate: bool = True,
) -> DataFrame:
    """Append incoming sales to the conformed layer, dropping exact duplicates by default."""
    store = Store(spark, location)
    derived = SALES_STAR.conformed_columns
    for stream in _replay_in_arrival_order(raw_sales(spark, data_dir), store):
        stream_appends(
            stream, store, "conformed.sales", "received_at", derived, deduplicate
        )
    return store.read("conformed.sales")


def stream_daily_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain totals by sale date and make; late-arriving rows count toward their sale date."""
    store = Store(spark, location)
    for stream in _replay_in_arrival_order(
        raw_sales(spark, data_dir).select(*INPUT_COLUMNS[DAILY_SALES]), store
    ):
        update_daily_sales(stream, store)
    return store.read(DAILY_SALES)


def stream_regional_windows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain regional totals in seven-day sliding arrival-time windows, including open ones."""
    store = Store(spark, location)
    regions = read_table(spark, data_dir, "branch_regions")
    for stream in _replay_in_arrival_order(
        raw_sales(spark, data_dir).select(*INPUT_COLUMNS[REGIONAL_WINDOWS]), store
    ):
        update_regional_windows(stream, store, regions)
    return store.read(REGIONAL_WINDOWS)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count invalid sales by arrival date and flag days whose error rate exceeds five percent."""
    store = Store(spark, location)
    sales = raw_sales(spark, data_dir)
    for stream in _replay_in_arrival_order(
        sales.select(*INPUT_COLUMNS[DAILY_QUALITY]), store
    ):
        keep_daily_quality(stream, store)
    return store.read(DAILY_QUALITY)


def stream_dealer_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 dealer history from the change feed, handling out-of-order changes."""
    store = Store(spark, location)
    for stream in _replay_as_stream(
        read_table(spark, data_dir, "dealer_changes"), store, F.col("load_no")
    ):
        stream_scd2_history(stream, store, "dealer_history", DEALER_FEED)
    return store.read("dealer_history")
