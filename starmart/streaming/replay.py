"""Replay an archived table into a landing folder to backfill or test a stream."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import shuffle_partition_count
from starmart.sources.csv import LINE
from starmart.sources.files import FileSystem
from starmart.workspace import unique_name

CSV_LINE_END = "\r\n"
LINES_PER_BLOCK = 2_000

FileWriter = Callable[..., None]


def write_parquet_files(rows: DataFrame, folder: str, *subfolders: str) -> None:
    """Write ``rows`` as Parquet files, partitioned by the ``subfolders`` columns."""
    rows.write.partitionBy(*subfolders).parquet(folder)


def write_csv_files(lines: DataFrame, folder: str, *subfolders: str) -> None:
    """Rebuild CSV files from archived lines (``file_id``, ``line_no``, ``line_text``).

    A large file's blocks are assigned round-robin to part files written in parallel. Each is stored
    under ``piece=<file_id>_<number>`` and starts with the file's line 1, or an empty line if none.
    """
    bucket_expr = (
        f"pmod(line_no div {LINES_PER_BLOCK}, {shuffle_partition_count(lines)})"
    )
    df = lines.withColumn("piece", F.expr(f"concat(file_id, '_', {bucket_expr})"))
    partition_cols = [*subfolders, "piece"]
    first_lines = (
        lines.where("line_no = 1").groupBy("file_id").agg(F.min(LINE).alias(LINE))
    )
    headers = (
        df.select("file_id", *partition_cols)
        .distinct()
        .join(first_lines, "file_id", "left")
        .fillna("")
    )
    (
        df.where("line_no != 1")
        .unionByName(headers, allowMissingColumns=True)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("line_no"))
        .select(*partition_cols, LINE)
        .write.partitionBy(*partition_cols)
        .text(folder, lineSep=CSV_LINE_END)
    )


def archived_file_id(path: Column) -> Column:
    """Extract the ``file_id`` from the path of a file written by ``write_csv_files``."""
    return (
        F.regexp_extract(path, r"/piece=(-?\d+)_\d+/[^/]+$", 1)
        .cast("long")
        .alias("file_id")
    )


def land_once(
    rows: DataFrame,
    landing_path: str,
    writer: FileWriter = write_parquet_files,
    *subfolders: str,
) -> None:
    """Stage ``rows`` and move all files to ``landing_path`` at once, unless it already exists."""
    fs = FileSystem(rows.sparkSession, landing_path)
    if not fs.exists(fs.root):
        staging_path = unique_name(f"{fs.root}_draft")
        writer(rows, staging_path, *subfolders)
        fs.move(staging_path, fs.root)


def land_in_batches(
    rows: DataFrame,
    landing_path: str,
    order_col: Column,
    num_batches: int,
    writer: FileWriter = write_parquet_files,
) -> Iterator[int]:
    """Land ``rows`` in roughly equal batches, yielding after each so that a stream can run.

    Batches are ranges of the numeric ``order_col``, so equal values stay together. All files are
    staged next to ``landing_path`` in one pass, then each batch is landed with a single move. A
    rerun lands only the remaining batches.
    """
    fs = FileSystem(rows.sparkSession, landing_path)
    staging_path = f"{fs.root}_waiting"
    if not fs.exists(staging_path):
        quantiles = [i / num_batches for i in range(1, num_batches)]
        positions = rows.select(order_col.alias("position"))
        bounds = (
            positions.approxQuantile("position", quantiles, 0.01) if quantiles else []
        )
        batch_col = sum(((order_col > bound).cast("int") for bound in bounds), F.lit(1))
        land_once(rows.withColumn("wave", batch_col), staging_path, writer, "wave")

    fs.make_folder(fs.root)
    for batch_no in range(1, num_batches + 1):
        if fs.exists(f"{staging_path}/wave={batch_no}"):
            fs.move(f"{staging_path}/wave={batch_no}", f"{fs.root}/wave_{batch_no}")
        yield batch_no
