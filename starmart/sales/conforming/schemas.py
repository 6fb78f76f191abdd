"""Type casting, schema enforcement and schema evolution for sales data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.merge import get_latest_rows, union_all, upsert
from starmart.operators.schema import (
    BAD_COLUMNS,
    apply_schema,
    change_types,
    split_by_schema,
)
from starmart.sales.data import raw_sales, read_table
from starmart.sales.model import ID_COLUMNS, SOURCE_COLUMNS, SOURCE_SCHEMA
from starmart.sources.store import Store
from starmart.workspace import prepare_for_reuse


def cast_columns(
    spark: SparkSession, data_dir: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast raw sales columns to the given ``types``; by default, ``units_sold`` to string."""
    return change_types(raw_sales(spark, data_dir), types or {"units_sold": "string"})


def enforce_schema(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Cast a batch of string columns to the sales schema and quarantine invalid rows.

    Returns all rows, typed, with an ``accepted`` flag and the ``bad_columns`` of rejected rows.
    """
    batch_df = read_table(spark, data_dir, "untyped_sales")
    accepted_df, rejected_df = split_by_schema(
        batch_df, SOURCE_SCHEMA, carry=["row_id"]
    )
    store = Store(spark, location)
    store.save({"typed_sales": accepted_df, "quarantine": rejected_df})

    result_df = union_all(
        [
            store.read("typed_sales"),
            apply_schema(store.read("quarantine"), SOURCE_SCHEMA),
        ]
    )
    return result_df.select(
        "row_id", *SOURCE_COLUMNS, F.isnull(BAD_COLUMNS).alias("accepted"), BAD_COLUMNS
    )


def evolve_schema(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert revised sales into the sales table, adding columns and widening the revenue type.

    The table is initialized from the raw sales. The latest revision of a key replaces all rows
    with that key, and unmatched existing rows get nulls in the new columns.
    """
    store = Store(spark, location)
    if "sales" not in store.current.tables:
        store.save({"sales": raw_sales(spark, data_dir).select(*SOURCE_COLUMNS)})
    revisions_df = get_latest_rows(
        read_table(spark, data_dir, "revised_sales"), ID_COLUMNS, ["revision_id"]
    )
    store.save(
        {
            "sales": upsert(
                store.read("sales"),
                prepare_for_reuse(revisions_df),
                ID_COLUMNS,
                evolve=True,
            )
        }
    )
    return store.read("sales")
