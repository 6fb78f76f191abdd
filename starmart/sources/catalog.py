"""Register stored tables in the session catalog so that SQL and BI tools can query them."""

import re

from pyspark.sql import DataFrame

from starmart.sources.store import PARTITION_COLUMN, Store, Table
from starmart.workspace import unique_name

CONFORMED, CURATED = "conformed", "curated"


def curated(table: str) -> str:
    """Return the stored name of a table in the curated layer."""
    return f"{CURATED}.{table}"


class CatalogLayers:
    """Manages the ``<prefix>_conformed`` and ``<prefix>_curated`` schemas for one store.

    The stored table ``curated.dim_branch`` is registered as ``<prefix>_curated.dim_branch``.
    All tables are external: the catalog references their files but does not manage them. A prefix
    must not be shared with another store; if omitted, a unique one is generated.
    """

    def __init__(self, store: Store, prefix: str | None = None):
        self.store = store
        self.spark = store.spark
        self.prefix = prefix or unique_name("star")
        if not re.fullmatch(r"[A-Za-z]\w*", self.prefix, re.ASCII):
            raise ValueError(
                f"a prefix is a letter, then letters, digits or _; got {prefix!r}"
            )
        for layer in (CONFORMED, CURATED):
            location = _sql_string_literal(store.table_folder(layer))
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.qualify(layer)} LOCATION {location}"
            )

    def qualify(self, name: str) -> str:
        """Return the qualified catalog name of a layer, or of a table given as ``layer.table``."""
        return f"{self.prefix}_{name}"

    def table(self, name: str) -> DataFrame:
        """Read ``layer.table`` through the catalog."""
        return self.spark.table(self.qualify(name))

    def register(self, *names: str) -> None:
        """Point the catalog at the current version of stored tables. No data is rewritten."""
        for name in names:
            table = self.store.current.tables.get(name)
            if table is None:
                continue
            if table.partitioned_by:
                self._register_partitions(name, table)
            else:
                self._register_folder(name, table)

    def unregister(self, *names: str) -> None:
        """Drop tables from the catalog without deleting their data files."""
        for name in names:
            if self._exists(name):
                self.spark.sql(f"DROP TABLE {self.qualify(name)}")

    def _exists(self, name: str) -> bool:
        qualified = self.qualify(name)
        if not self.spark.catalog.tableExists(qualified):
            return False
        if self.spark.catalog.getTable(qualified).tableType != "EXTERNAL":
            raise ValueError(f"{qualified} exists and is not an external table")
        return True

    def _register_folder(self, name: str, table: Table) -> None:
        folder = table.folder if table.folders else f"{self.store.location}/no_rows"
        if not table.folders:
            self.store.files.make_folder(folder)
        qualified = self.qualify(name)
        location = f"LOCATION {_sql_string_literal(folder)}"
        if self._exists(name) and self.table(name).schema.toDDL() == table.schema:
            self.spark.sql(f"ALTER TABLE {qualified} SET {location}")
        else:
            self.unregister(name)
            self.spark.sql(
                f"CREATE TABLE {qualified} ({table.schema}) USING parquet {location}"
            )

    def _register_partitions(self, name: str, table: Table) -> None:
        # Add partitions to a staging table first, so readers never see the table without them.
        staging_table = unique_name(self.qualify(name))
        self.spark.sql(
            f"CREATE TABLE {staging_table} ({table.schema}, {PARTITION_COLUMN} INT) USING parquet "
            f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {_sql_string_literal(self.store.table_folder(name))}"
        )
        partitions = " ".join(
            f"PARTITION ({PARTITION_COLUMN} = {partition_id}) LOCATION {_sql_string_literal(folder)}"
            for partition_id, folder in table.folders.items()
        )
        if partitions:
            self.spark.sql(f"ALTER TABLE {staging_table} ADD {partitions}")
        self.unregister(name)
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.qualify(name)}")


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
