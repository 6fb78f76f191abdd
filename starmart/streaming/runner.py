"""Run streaming queries that write to a store.

Each call processes the files that arrived since the previous call and then stops. The checkpoint
is stored with the tables, so the next call resumes from it, even in another session.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starmart.sources.files import FileSystem
from starmart.sources.parquet import empty_table
from starmart.sources.store import Store, Table
from starmart.workspace import scratch

# By default, Spark ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def folder_reader(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader for files under ``folder``, recursively and regardless of age."""
    FileSystem(spark, folder).make_folder(folder)
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a streaming DataFrame."""
    return folder_reader(spark, folder).schema(schema).parquet(folder)


def for_each_batch(
    stream: DataFrame, store: Store, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with each new micro-batch and its number, at least once."""
    (
        stream.writeStream.option("checkpointLocation", f"{store.location}/_checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
        .awaitTermination()
    )


def publish_stream_batches(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame], Mapping[str, Table]],
) -> None:
    """Publish the tables that ``write_batch`` returns for each new micro-batch, exactly once.

    The batch number is committed with the tables, so a committed batch that Spark replays after a
    failure is skipped. If no data has ever arrived, the tables are created empty.
    """

    @scratch()
    def publish_batch(batch_df: DataFrame, batch_no: int) -> None:
        if batch_no > store.current.notes.get("batch_no", -1):
            store.publish(write_batch(batch_df), batch_no=batch_no)

    for_each_batch(stream, store, publish_batch)
    if not store.current.tables:
        store.publish(write_batch(empty_table(store.spark, stream.schema)))
