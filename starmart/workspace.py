"""Storage for intermediate results, and heuristics for when to materialize them."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

TINY_BYTES = 1 << 20
UNKNOWN_BYTES = 2**63 - 1
_ORDER_PRESERVING_NODES = {
    "LogicalRelation",
    "Range",
    "SubqueryAlias",
    "Project",
    "Filter",
    "Generate",
}
_RELEASES: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors share and which survives their loss."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Return ``label`` with a unique random suffix."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{shared_folder(spark)}/starmart/{unique_name(label)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read the result back.

    This truncates the lineage, freezes partitioning-dependent values, survives executor loss,
    and gives the optimizer an actual size instead of an estimate. The new folder is deleted when
    the enclosing ``scratch`` block exits or, if there is none, when the application ends.
    """
    spark = rows.sparkSession
    folder = work_folder(spark, "step")
    rows.write.parquet(folder, mode="errorifexists")
    _schedule_cleanup(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_buckets(rows: DataFrame, num_buckets: int, *keys: str) -> DataFrame:
    """Materialize ``rows`` bucketed by ``keys``, so joins on those keys do not reshuffle it."""
    spark = rows.sparkSession
    folder = work_folder(spark, "step")
    table_name = unique_name("buckets")
    writer = rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(table_name, "parquet", "errorifexists", path=folder)
    _schedule_cleanup(spark, folder)
    bucketed_df = spark.table(table_name)
    # Bucketing metadata is only available via the catalog. Dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames returned by ``materialize`` using a single Parquet scan."""
    folders = {file.rpartition("/")[0] for df in dfs for file in df.inputFiles()}
    reader = dfs[0].sparkSession.read.schema(dfs[0].schema)
    return reader.parquet(*map(unquote, sorted(folders)))


def _schedule_cleanup(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if cleanup_stack := _RELEASES.get():
        cleanup_stack.callback(fs.delete, path, True)
    else:
        fs.deleteOnExit(path)


@contextmanager
def scratch() -> Iterator[None]:
    """Delete data materialized within the block on exit; it must not be read afterwards."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_RELEASES.reset, _RELEASES.set(cleanup_stack))
        yield


def materialize_and_cleanup(
    transform: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize the result of ``transform`` and delete its intermediate results."""
    outer_context = copy_context()
    with scratch():
        return outer_context.run(materialize, transform(*args))


def input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest table that ``rows`` reads, or ``UNKNOWN_BYTES``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_small(rows: DataFrame) -> bool:
    """Return whether every input table of ``rows`` is within the broadcast threshold."""
    return input_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def is_tiny(rows: DataFrame) -> bool:
    """Return whether the input of ``rows`` is small enough to sort in a single task."""
    return input_bytes(rows) <= TINY_BYTES and is_small(rows)


def has_deterministic_order(rows: DataFrame) -> bool:
    """Return whether ``rows`` is read directly from files, so task retries see the same order."""

    def preserves_order(node) -> bool:
        children = node.children()
        return node.nodeName() in _ORDER_PRESERVING_NODES and all(
            preserves_order(children.apply(i)) for i in range(children.size())
        )

    return preserves_order(rows._jdf.queryExecution().analyzed())


def prepare_for_reuse(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless the input is so small that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)


def distinct_values(rows: DataFrame, expression: str) -> set:
    """Collect a low-cardinality SQL expression's distinct values; small input skips the shuffle."""
    values = rows.selectExpr(expression)
    return {
        x
        for (x,) in (values.coalesce(1) if is_small(rows) else values)
        .distinct()
        .collect()
    }


def run_in_parallel(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently and return their results by name."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
