"""Incremental extraction from the sales source, using a high watermark on ``date_id``.

The source is replayed in load order: there is one run per load, which sees that load and all
earlier ones. The results show how many late-arriving sales each extraction strategy misses.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count
from starmart.operators.skew import lookup
from starmart.plans.extracts import (
    RUN_NO,
    WATERMARKS,
    copy_above_mark,
    copy_with_lookback,
)
from starmart.plans.feeds import load_numbers
from starmart.sales.data import raw_sales
from starmart.sources.store import Store
from starmart.specs import RAW


def _replay_incremental_loads(
    source: DataFrame, store: Store, copy_fn: Callable[..., None]
) -> None:
    # An empty source still gets one run, which creates the tables.
    for load_no in load_numbers(source) or [0]:
        copy_fn(store, source.where(F.col("load_no") <= load_no), "date_id", load_no)


def watermark_extract(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Copy only rows above the stored watermark, and report each run's copied and missed rows.

    A row is missed if its ``date_id`` is null, or at or below the watermark when the row arrives.
    """
    source = raw_sales(spark, data_dir)
    store = Store(spark, location)
    _replay_incremental_loads(source, store, copy_above_mark)

    watermarks = store.read(WATERMARKS).withColumnRenamed(RUN_NO, "load_no")
    missed_counts = (
        lookup(source, watermarks, ["load_no"])
        .groupBy("load_no", "last_mark", "new_mark")
        .agg(F.expr("count_if(date_id IS NULL OR date_id <= last_mark) AS missed_rows"))
    )
    copied_totals = (
        store.read(RAW)
        .groupBy(F.col(RUN_NO).alias("load_no"))
        .agg(row_count("copied_rows"), F.sum("revenue").alias("copied_revenue"))
    )
    return missed_counts.join(copied_totals, "load_no", "left").selectExpr(
        "load_no",
        "last_mark",
        "new_mark",
        "coalesce(copied_rows, 0) AS copied_rows",
        "copied_revenue",
        "missed_rows",
    )


def watermark_lookback_extract(
    spark: SparkSession, data_dir: str, location: str | None = None, lookback: int = 60
) -> DataFrame:
    """Re-extract the last ``lookback`` date IDs on every run to capture late-arriving rows.

    Returns source and raw layer row counts per ``date_id``; a date with fewer landed rows is
    still incomplete.
    """
    source = raw_sales(spark, data_dir)
    store = Store(spark, location)
    _replay_incremental_loads(
        source, store, partial(copy_with_lookback, lookback=lookback)
    )

    landed_totals = (
        store.read(RAW)
        .groupBy("date_id")
        .agg(row_count("landed_rows"), F.sum("revenue").alias("landed_revenue"))
    )
    source_counts = source.groupBy("date_id").agg(row_count("source_rows"))
    return source_counts.join(landed_totals, "date_id", "left").fillna(0, "landed_rows")
