"""JDBC source and sink for SQL database tables."""

import re
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

URL_SETTING = "spark.starmart.database.url"
EMBEDDED_URL = "jdbc:derby:memory:starmart;create=true"
WRITE_ATTEMPTS = 3
# The widest decimal type supported across common databases; used to compare totals.
DECIMAL_TYPE = "DECIMAL(31, 4)"


@dataclass(frozen=True)
class Database:
    """A JDBC connection.

    Attributes:
        options: Additional Spark JDBC options, such as ``user`` and ``password``.
        connections: Maximum number of concurrent connections per table.
        table_prefix: Prepended to every table name, so that star schemas can share a database.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    table_prefix: str = ""

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.starmart.database.url``.

        A local session falls back to an embedded in-memory database for experimentation. Other
        processes cannot access that database, so the setting is required on a cluster.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url is None and not re.fullmatch(
            r"local(\[.*])?", spark.sparkContext.master
        ):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(url or EMBEDDED_URL)

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, using batched inserts over parallel connections.

        If an executor is lost just after a task commits, the retried task inserts duplicates.
        The row count is therefore validated, and the write is retried on a mismatch.
        """
        options = {
            "batchsize": 10_000,
            "numPartitions": self.connections,
            **self.options,
        }
        expected_count = df.count()
        for _ in range(WRITE_ATTEMPTS):
            df.write.options(**options).jdbc(
                self.url, self.table_prefix + name, "overwrite"
            )
            (actual_count,) = self.totals(df.sparkSession, name)
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{name} has {actual_count} rows in the database, not {expected_count}"
        )

    def totals(
        self, spark: SparkSession, name: str, measures: Sequence[str] = ()
    ) -> tuple:
        """Return a table's row count and the sums of ``measures``, computed in the database."""
        columns = map(self._dialect(spark).quoteIdentifier, measures)
        sums = "".join(
            f", SUM(CAST({c} AS {DECIMAL_TYPE})) s{i}" for i, c in enumerate(columns)
        )
        query = f"SELECT COUNT(*) n{sums} FROM {self.table_prefix}{name}"
        return tuple(self._read(spark, query=query).first())

    def rename_over(self, spark: SparkSession, renames: Mapping[str, str]) -> None:
        """Rename tables in one transaction, dropping any existing tables with the target names.

        The change is atomic for readers if the database supports transactional DDL.
        """
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        dialect, statements = self._dialect(spark), []

        def build_jdbc_options(name: str):
            options = {**self.options, "url": self.url, "dbtable": name}
            return jdbc.JdbcOptionsInWrite(spark._jvm.PythonUtils.toScalaMap(options))

        connection_factory = dialect.createConnectionFactory(build_jdbc_options("none"))
        with closing(connection_factory.apply(-1)) as connection:
            for pair in renames.items():
                old_name, new_name = (self.table_prefix + name for name in pair)
                if jdbc.JdbcUtils.tableExists(connection, build_jdbc_options(new_name)):
                    statements.append(dialect.dropTable(new_name))
                statements.append(self._rename_statement(old_name, new_name))
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    for sql in statements:
                        statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    def read_table(self, spark: SparkSession, name: str, split_by: str) -> DataFrame:
        """Read a table range-partitioned on the integer column ``split_by``, including nulls."""
        name = self.table_prefix + name
        column = self._dialect(spark).quoteIdentifier(split_by)
        bounds_query = f"SELECT MIN({column}) lo, MAX({column}) hi FROM {name}"
        lower_bound, upper_bound = self._read(spark, query=bounds_query).first()
        if lower_bound is None:
            return self._read(spark, dbtable=name)
        return self._read(
            spark,
            dbtable=name,
            partitionColumn=split_by,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _rename_statement(self, old_name: str, new_name: str) -> str:
        if self.url.startswith(("jdbc:derby", "jdbc:db2")):
            return f"RENAME TABLE {old_name} TO {new_name}"
        if self.url.startswith("jdbc:sqlserver"):
            return f"EXEC sp_rename '{old_name}', '{new_name}'"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    def _read(self, spark: SparkSession, **options: object) -> DataFrame:
        options = {"fetchsize": 10_000, **self.options, **options}
        return spark.read.load(format="jdbc", url=self.url, **options)
