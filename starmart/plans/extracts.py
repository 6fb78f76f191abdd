"""Incremental extracts from a growing source into the raw layer.

Both copy strategies filter directly on the watermark column, so that predicate pushdown lets a
database or Parquet scan skip previously copied data.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.plans.layouts import enforce_batch_schema
from starmart.sources.store import Store
from starmart.specs import LOAD_NO, RAW

WATERMARKS, RUN_NO = "watermarks", "run_no"


def append_load(
    store: Store, batch: DataFrame, load_no: int, evolve: bool = False
) -> None:
    """Append a batch to the raw layer as load ``load_no``, unless it was already appended.

    A batch with a new schema is rejected unless ``evolve`` is set; see
    ``layouts.enforce_batch_schema``.
    """
    if load_no > store.current.notes.get("last_appended", load_no - 1):
        batch, notes = enforce_batch_schema(
            store, RAW, batch.withColumn(LOAD_NO, F.lit(load_no)), evolve
        )
        store.publish({RAW: store.append(RAW, batch)}, last_appended=load_no, **notes)


def copy_above_mark(
    store: Store, source: DataFrame, column: str, run_no: int, evolve: bool = False
) -> None:
    """Append the rows whose ``column`` exceeds the stored watermark, and advance the watermark.

    Copied rows are tagged with ``run_no``, and the ``watermarks`` table logs each run's
    ``last_mark`` and ``new_mark``. Data and watermark are published atomically, so an interrupted
    run is safe to retry. A run that is already logged is a no-op. With ``evolve``, the source may
    add columns or widen types.
    """
    previous_run = _last_run(store)
    if previous_run and previous_run[RUN_NO] >= run_no:
        return
    last_watermark = previous_run["new_mark"] if previous_run else None
    new_rows = (
        source
        if last_watermark is None
        else source.where(F.col(column) > F.lit(last_watermark))
    )
    max_value = new_rows.agg(F.max(column)).first()[0]
    new_watermark = last_watermark if max_value is None else max_value

    # The upper bound defers rows that arrive during the copy to the next run.
    batch = new_rows.where(F.col(column) <= F.lit(new_watermark)).withColumn(
        RUN_NO, F.lit(run_no)
    )
    batch, notes = enforce_batch_schema(store, RAW, batch, evolve)
    raw_table = store.append(RAW, batch)
    log_entry = _build_log_entry(
        source, column, run_no, last_mark=last_watermark, new_mark=new_watermark
    )
    store.publish(
        {RAW: raw_table, WATERMARKS: store.append(WATERMARKS, log_entry)}, **notes
    )


def copy_with_lookback(
    store: Store, source: DataFrame, column: str, run_no: int, lookback: int
) -> None:
    """Reload rows for the raw layer's top ``lookback`` values of ``column``, plus all higher ones.

    This captures late-arriving rows. The lowest value in the lookback window, the ``floor``, is
    logged in the ``watermarks`` table for the next run. Each run overwrites the rows at or above
    it; rows below it are never rewritten.
    """
    previous_run = _last_run(store)
    if previous_run and previous_run[RUN_NO] >= run_no:
        return
    lower_bound = previous_run["floor"] if previous_run else None
    batch = source.where(
        F.isnotnull(column)
        if lower_bound is None
        else F.col(column) >= F.lit(lower_bound)
    )
    top_values = (
        batch.select(column)
        .distinct()
        .orderBy(F.desc(column))
        .limit(lookback)
        .collect()
    )
    if len(top_values) == lookback:
        lower_bound = top_values[-1][0]

    raw_table = store.replace_tail(
        RAW, batch, settled=F.col(column) < F.lit(lower_bound)
    )
    log_entry = _build_log_entry(source, column, run_no, floor=lower_bound)
    store.publish({RAW: raw_table, WATERMARKS: store.append(WATERMARKS, log_entry)})


def _last_run(store: Store) -> Row | None:
    log_table = store.current.tables.get(WATERMARKS)
    return (
        store.scan(log_table.newest_part()).orderBy(F.desc(RUN_NO)).first()
        if log_table
        else None
    )


def _build_log_entry(
    source: DataFrame, column: str, run_no: int, **watermarks: object
) -> DataFrame:
    watermark_type = source.schema[column].dataType
    return source.sparkSession.range(1, numPartitions=1).select(
        F.lit(run_no).alias(RUN_NO),
        *(
            F.lit(value).cast(watermark_type).alias(name)
            for name, value in watermarks.items()
        ),
    )
