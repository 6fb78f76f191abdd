"""A group of versioned Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, and overwriting a folder that a plan reads destroys its data.
Every write therefore goes to a new folder, and a job commits by publishing a *snapshot*: a small
JSON manifest of each table's current folders. Until then, readers see the previous state and a
failed job can be rerun. Earlier snapshots stay readable. A store supports one writer at a time.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.schema import merge_schemas
from starmart.operators.skew import shuffle_partition_count
from starmart.sources.files import FileSystem
from starmart.sources.parquet import empty_table, read_parquet
from starmart.workspace import (
    distinct_values,
    has_deterministic_order,
    run_in_parallel,
    input_bytes,
    is_small,
    unique_name,
    work_folder,
)

PARTITION_COLUMN = "part"
BYTES_PER_WRITE_TASK = 512 << 20
MAX_SEPARATE_WRITES = 8
_APPENDS, _TAIL = "snapshot", -1


@dataclass(frozen=True)
class Table:
    """One version of a table.

    Attributes:
        schema: The schema as a DDL string.
        folders: The folder of each partition; an unpartitioned table has one, numbered 0.
        partitioned_by: The partition expression or scheme.
    """

    schema: str
    folders: Mapping[int, str]
    partitioned_by: str | None = None

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> "Table":
        folders = {
            int(partition_id): folder
            for partition_id, folder in data["folders"].items()
        }
        return cls(data["schema"], folders, data["partitioned_by"])

    @property
    def folder(self) -> str:
        """The folder of a single-partition table."""
        (folder,) = self.folders.values()
        return folder

    def only(self, partitions: Iterable[int]) -> "Table":
        """Return the table pruned to the given partitions."""
        return replace(
            self, folders={p: self.folders[p] for p in partitions if p in self.folders}
        )

    def partition(self, partition_id: int) -> "Table":
        """Return one partition as an unpartitioned table."""
        return Table(self.schema, {0: self.folders[partition_id]})

    def newest_part(self) -> "Table":
        """Return the partition written by the latest append."""
        return self.partition(max(self.folders))

    def over(self, base: "Table | None") -> "Table":
        """Overlay this table's partitions on ``base``, replacing those with the same ID."""
        return replace(self, folders={**base.folders, **self.folders}) if base else self


@dataclass(frozen=True)
class Snapshot:
    """A store's tables at a point in time, with the writer's progress metadata in ``notes``."""

    number: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class Store:
    """The tables under ``location``, which defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.files = FileSystem(spark, location or work_folder(spark, "store"))
        self.location = self.files.root
        manifests = self.files.names(f"{self.location}/_snapshots")
        self.current = self.snapshot(
            int(manifests[-1].removesuffix(".json")) if manifests else 0
        )

    @property
    def next_number(self) -> int:
        """The number of the next snapshot."""
        return self.current.number + 1

    def snapshot(self, number: int) -> Snapshot:
        """Load a snapshot by number; snapshot 0 is the empty store."""
        if number == 0:
            return Snapshot()
        manifest = json.loads(self.files.read_text(self._snapshot_path(number)))
        tables = {
            name: Table.from_dict(table) for name, table in manifest["tables"].items()
        }
        return Snapshot(number, tables, manifest["notes"])

    def scan(self, table: Table) -> DataFrame:
        """Read a table version, whether or not it has been published."""
        return read_parquet(self.spark, table.schema, *table.folders.values())

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.scan(self.current.tables[name])

    def read_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table, treating a missing one as empty so first runs need no special case."""
        return (
            self.read(name)
            if name in self.current.tables
            else empty_table(self.spark, schema)
        )

    def write(self, name: str, rows: DataFrame) -> Table:
        """Write a full new version of a table. It is not visible to readers until published."""
        folder = self._new_folder(name)
        rows.write.parquet(folder)
        return Table(_columns(rows), {0: folder})

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, Table]:
        """Write new versions of several tables in parallel."""
        writes = {name: partial(self.write, name, df) for name, df in tables.items()}
        return run_in_parallel(self.spark, writes)

    def write_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: str,
        cluster: bool = True,
        sort_by: Sequence[str] = (),
        gathered: DataFrame | None = None,
    ) -> Table:
        """Write one folder per value of ``partition_expr``, an integer SQL expression.

        ``cluster`` first shuffles each partition into a number of tasks based on the input size,
        which avoids small files. Already ordered input does not need it. ``sort_by`` sorts each
        file so that filters on those columns can skip row groups. ``gathered`` holds additional
        rows that were read from such partitions, and is written without a shuffle.
        """
        folder = self._new_folder(name)
        df = rows.withColumn(PARTITION_COLUMN, F.expr(partition_expr))
        if cluster:
            num_salts = min(
                1 + input_bytes(rows) // BYTES_PER_WRITE_TASK,
                shuffle_partition_count(rows),
            )
            salt = F.pmod(
                F.hash(F.spark_partition_id(), *rows.columns), F.lit(num_salts)
            )
            df = df.withColumn("_lane", salt)
            df = df.repartition(
                shuffle_partition_count(rows), PARTITION_COLUMN, "_lane"
            ).drop("_lane")
        if gathered is not None:
            df = df.unionByName(
                gathered.withColumn(PARTITION_COLUMN, F.expr(partition_expr))
            )
        if sort_by:
            df = df.sortWithinPartitions(PARTITION_COLUMN, *sort_by)
        df.write.partitionBy(PARTITION_COLUMN).parquet(folder)
        folders = {}
        for child in self.files.names(folder):
            value = child.removeprefix(f"{PARTITION_COLUMN}=")
            if not value.lstrip("-").isdigit():
                raise ValueError(
                    f"rows of {name} have no integer value for {partition_expr}"
                )
            folders[int(value)] = f"{folder}/{child}"
        return Table(_columns(rows.drop(PARTITION_COLUMN)), folders, partition_expr)

    def write_apart(self, name: str, rows: DataFrame, partition_expr: str) -> Table:
        """Write partitions like ``write_partitions``, but without a shuffle.

        Spark sorts all rows in a task before a partitioned write. To avoid that sort, large input
        that is read directly from files and has few partitions is scanned once per partition.
        """
        is_large_scan = has_deterministic_order(rows) and not is_small(rows)
        values = distinct_values(rows, partition_expr) if is_large_scan else set()
        if not 0 < len(values) <= MAX_SEPARATE_WRITES or {type(x) for x in values} != {
            int
        }:
            return self.write_partitions(name, rows, partition_expr, cluster=False)
        base_path = self._new_folder(name)
        folders = {
            value: f"{base_path}/{PARTITION_COLUMN}={value}" for value in sorted(values)
        }
        for value, folder in folders.items():
            rows.where(F.expr(partition_expr) == value).drop(
                PARTITION_COLUMN
            ).write.parquet(folder)
        return Table(_columns(rows.drop(PARTITION_COLUMN)), folders, partition_expr)

    def append(self, name: str, rows: DataFrame) -> Table:
        """Write a new version with ``rows`` appended, reusing the current version's files.

        ``rows`` may add columns or widen types; existing files are then read with the new schema.
        """
        existing = self.current.tables.get(name)
        if existing and merge_schemas(existing.schema, _columns(rows)) != _columns(
            rows
        ):
            raise ValueError(
                f"cannot append ({_columns(rows)}) to {name} ({existing.schema})"
            )
        appended = self.write(name, rows)
        return Table(
            appended.schema, {self.next_number: appended.folder}, _APPENDS
        ).over(existing)

    def replace_tail(self, name: str, rows: DataFrame, settled: Column) -> Table:
        """Write a new version of a table that has a single mutable partition, its *tail*.

        ``rows`` replaces the current tail. Rows matching ``settled`` are appended as an immutable
        partition and never rewritten; the rest become the new tail.
        """
        df = rows.withColumn(
            PARTITION_COLUMN, F.when(settled, self.next_number).otherwise(_TAIL)
        )
        written = self.write_apart(name, df, PARTITION_COLUMN)
        existing = self.current.tables.get(name)
        return written.over(
            existing and existing.only(existing.folders.keys() - {_TAIL})
        )

    def publish(self, tables: Mapping[str, Table], **notes: Any) -> None:
        """Atomically commit table versions and ``notes`` metadata, leaving the rest unchanged."""
        tables = {**self.current.tables, **tables}
        notes = {**self.current.notes, **notes}
        snapshot = Snapshot(self.next_number, tables, notes)
        self.files.create_text(
            self._snapshot_path(snapshot.number), json.dumps(asdict(snapshot))
        )
        self.current = snapshot

    def save(self, tables: Mapping[str, DataFrame], **notes: Any) -> None:
        """Replace tables by writing new versions and publishing them in one snapshot."""
        self.publish(self.write_all(tables), **notes)

    def compact(self, name: str) -> None:
        """Compact a table built from many appends into one folder of well-sized files."""
        if self.current.tables[name].partitioned_by not in (None, _APPENDS):
            raise ValueError(f"later writes rely on the partitions of {name}")
        self.save({name: self.read(name).hint("rebalance")})

    def unused_folders(self, oldest_kept: int) -> list[str]:
        """List the version folders not referenced by snapshot ``oldest_kept`` or any later one.

        This includes orphaned output from failed jobs. The store never deletes data itself; pass
        these paths to the storage system's retention tools while no job is writing.
        """
        referenced = {
            folder.rpartition(f"/{PARTITION_COLUMN}=")[0] or folder
            for number in range(
                min(oldest_kept, self.current.number), self.current.number + 1
            )
            for table in self.snapshot(number).tables.values()
            for folder in table.folders.values()
        }
        table_roots = map(self.table_folder, self.current.tables)
        versions = (
            f"{root}/{child}"
            for root in table_roots
            for child in self.files.names(root)
        )
        return sorted(set(versions) - referenced)

    def table_folder(self, name: str) -> str:
        """Return the root folder of a table's versions; dots in the name become subfolders."""
        return f"{self.location}/{name.replace('.', '/')}"

    def _new_folder(self, name: str) -> str:
        return f"{self.table_folder(name)}/{unique_name(f'v{self.next_number}')}"

    def _snapshot_path(self, number: int) -> str:
        return f"{self.location}/_snapshots/{number:012d}.json"


def _columns(rows: DataFrame) -> str:
    return rows.schema.toNullable().toDDL()
