"""Exactly-once ingestion of CSV files from a landing folder into the raw layer."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.numbers import row_count
from starmart.operators.merge import union_all
from starmart.operators.quality import TotalsMismatchError
from starmart.sources.csv import (
    FIRST_MISMATCH,
    LINE,
    OK,
    REASON,
    VERDICT,
    HeaderCheck,
    is_blank_line,
    parse_lines,
)
from starmart.sources.store import Store, Table
from starmart.specs import LOAD_NO, RAW
from starmart.streaming.runner import folder_reader, publish_stream_batches
from starmart.workspace import run_in_parallel, materialize

QUARANTINE = "quarantine"
HELD_LINES = "held_lines"
LANDED_FILES = "landed_files"
SOURCE_FILE_COLUMN = "source_file"


def _source_file_path(path: Column) -> Column:
    return path.alias(SOURCE_FILE_COLUMN)


def ingest_csv(
    store: Store,
    landing_path: str,
    schema: StructType,
    *,
    line_end: str | None = None,
    files_per_batch: int | None = None,
    headers: HeaderCheck | None = None,
    identify: Callable[[Column], Column] = _source_file_path,
) -> None:
    """Ingest the UTF-8 files under ``landing_path`` that have not been processed yet.

    Each file's header (its first line) and blank lines are skipped. Valid lines are parsed into
    ``raw``; invalid lines go to ``quarantine`` with their text and rejection reason. Both tables
    record the ``source_file`` and the batch's ``load_no``. ``landed_files`` lists the files with
    their line counts.

    Args:
        line_end: The line separator. By default, CR, LF and CRLF are all recognized.
        headers: Validates each file's header. Lines from files that fail go to ``held_lines``
            instead, and ``landed_files`` records every file's header and validation result.
        identify: Derives the source ID column from a file's path. Files with the same ID are
            part files of one extract, each with its own header, and are reported together.
    """
    reader = folder_reader(store.spark, landing_path, files_per_batch)
    lines = reader.text(landing_path, lineSep=line_end).selectExpr(
        "_metadata.file_path AS _path",
        "_metadata.file_block_start = 0 AS _in_first_block",
        f"value AS {LINE}",
    )

    def write_batch(batch_df: DataFrame) -> dict[str, Table]:
        # A batch has fixed splits that are read in order, so line IDs are the same on every scan.
        indexed_lines = batch_df.withColumns(
            {LOAD_NO: F.lit(store.next_number), "_id": F.monotonically_increasing_id()}
        )
        source_id = identify(F.col("_path"))
        file_stats = _summarize_files(indexed_lines, headers, schema).select(
            source_id, "*"
        )
        id_col = file_stats.columns[0]
        records = indexed_lines.join(file_stats.select("_id"), "_id", "anti").where(
            ~is_blank_line()
        )
        invalid_files = file_stats.where(F.col(VERDICT) != OK).select(
            "_path", "header", VERDICT
        )
        accepted_lines = (
            records.join(invalid_files, "_path", "anti") if headers else records
        )
        parsed = parse_lines(accepted_lines.select(source_id, LOAD_NO, LINE), schema)
        outputs = {
            RAW: parsed.where(F.isnull(REASON)).select(*schema.names, LOAD_NO, id_col),
            QUARANTINE: parsed.where(F.isnotnull(REASON)).select(
                id_col, LOAD_NO, LINE, REASON
            ),
            LANDED_FILES: file_stats.groupBy(
                id_col, LOAD_NO, "header", VERDICT, FIRST_MISMATCH
            ).agg(
                (1 + F.sum(F.col("line_count") - 1)).alias("line_count"),
                F.sum("data_lines").alias("data_lines"),
            ),
        }
        if headers:
            held_lines = records.join(invalid_files, "_path")
            outputs[HELD_LINES] = held_lines.select(
                source_id, LOAD_NO, "header", VERDICT, LINE
            )
        appends = {
            name: partial(store.append, name, df) for name, df in outputs.items()
        }
        tables = run_in_parallel(store.spark, appends)
        if headers:
            appended = {
                name: store.scan(table.newest_part()) for name, table in tables.items()
            }
            _reconcile_line_counts(appended, id_col)
        return tables

    publish_stream_batches(lines, store, write_batch)


def _summarize_files(
    lines: DataFrame, validator: HeaderCheck | None, schema: StructType
) -> DataFrame:
    """Return each file's line counts, header ``_id`` and any header validation results."""
    first_block_id = F.when(F.col("_in_first_block"), F.col("_id"))
    is_non_blank = ~is_blank_line()
    has_header = F.min(F.when(is_non_blank, first_block_id)).eqNullSafe(
        F.min(first_block_id)
    )
    stats = materialize(
        lines.groupBy("_path", LOAD_NO).agg(
            F.min(first_block_id).alias("_id"),
            row_count("line_count"),
            (F.count_if(is_non_blank) - has_header.cast("int")).alias("data_lines"),
        )
    )
    if validator is None:
        dtypes = {"header": "string", VERDICT: "string", FIRST_MISMATCH: "int"}
        return stats.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in dtypes.items()}
        )
    with_header = stats.join(lines.select("_id", F.col(LINE).alias("header")), "_id")
    return materialize(
        with_header.withColumns(validator.findings(F.col("header"), schema.names))
    )


def _reconcile_line_counts(appended: dict[str, DataFrame], id_col: str) -> None:
    """Raise unless each extract's raw, quarantined and held lines sum to its data line count."""
    counts = [
        appended[LANDED_FILES].select(id_col, F.col("data_lines").alias("unplaced"))
    ]
    counts += [
        appended[name].select(id_col, F.lit(-1).alias("unplaced"))
        for name in (RAW, QUARANTINE, HELD_LINES)
    ]
    count_diffs = (
        union_all(counts).groupBy(id_col).agg(F.sum("unplaced").alias("unplaced"))
    )
    if mismatch := count_diffs.where("unplaced != 0").first():
        raise TotalsMismatchError(f"lines were lost or doubled: {mismatch.asDict()}")
