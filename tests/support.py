"""Helpers for building test DataFrames and comparing results with each other or reference SQL."""

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sales.data import SCHEMAS

DEFAULT_SALE = {
    "branch_id": "B1",
    "dealer_id": "D1",
    "model_id": "Avr-M1",
    "revenue": 100,
    "units_sold": 1,
    "date_id": "DT01",
    "sale_day": 1,
    "sale_month": 5,
    "sale_year": 2023,
    "branch_name": "North",
    "dealer_name": "Alpha",
    "product_name": "Avrenna",
    "load_no": 1,
    "received_at": dt.datetime(2023, 5, 2, 8),
}


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_sale(**overrides: object) -> tuple:
    """Return a raw sales row built from DEFAULT_SALE with the given columns overridden."""
    return tuple({**DEFAULT_SALE, **overrides}.values())


def raw(spark: SparkSession, *sales: tuple) -> DataFrame:
    """Create a raw sales DataFrame from the given rows."""
    return table(spark, SCHEMAS["raw_sales"], sales)


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    records = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in records
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the DuckDB result (floats to nine digits)."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual = _sorted(actual)
    expected = _sorted(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for row, values in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _is_close(*values), (
                    name,
                    actual[row : row + 1].to_pylist(),
                    values[1],
                )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{data_type.value_type}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(column.name, format_type(column.type)) for column in table.schema]


def _sorted(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    order_by = ", ".join(f'"{column.name}"' for column in sort_columns)
    with duckdb.connect() as connection:
        return connection.from_arrow(table).order(order_by).to_arrow_table()


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
