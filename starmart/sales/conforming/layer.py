"""Jobs that load and report on the conformed layer, with optional upstream cleansing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.merge import deduplicate_by_first_arrival
from starmart.operators.quality import cleanse
from starmart.operators.spellings import (
    forward_fill_attributes,
    apply_spelling_corrections,
    find_spelling_corrections,
)
from starmart.plans.star import Star
from starmart.sales.data import raw_sales
from starmart.sales.model import ID_COLUMNS, SALES_STAR
from starmart.sources.parquet import sql_on_path
from starmart.sources.store import Store
from starmart.workspace import materialize, scratch

# Maps each name column to the natural key of its dimension.
NAME_TO_ID_COLUMN = {
    "branch_name": "branch_id",
    "dealer_name": "dealer_id",
    "product_name": "model_id",
}


def conformed_sales_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Overwrite the conformed layer with all raw sales, adding model family and revenue per unit.

    No rows are dropped or cleansed. The layer is registered as ``<prefix>_conformed.sales`` and
    read back with a SQL query on its path.
    """
    star = Star(spark, SALES_STAR, location, prefix)
    star.load_conformed(raw_sales(spark, data_dir))
    return sql_on_path(spark, star.conformed.folder)


def units_by_year_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by year and branch name, in descending order of units within each year.

    Grouping is by name, so branches that share a name are combined and a renamed branch is split.
    """
    return (
        raw_sales(spark, data_dir)
        .groupBy("sale_year", "branch_name")
        .agg(F.sum("units_sold").alias("total_units_sold"))
        .orderBy("sale_year", F.desc("total_units_sold"), "branch_name")
    )


def cleanse_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the raw sales with strings trimmed and blanks converted to null.

    Rows are not deduplicated, since identical sales can be legitimate.
    """
    store = Store(spark, location)
    store.save({"cleansed_sales": cleanse(raw_sales(spark, data_dir))})
    return store.read("cleansed_sales")


@scratch()
def normalize_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the sales with canonical ID and name spellings, and missing names forward-filled.

    IDs that differ only in case, whitespace or accent encoding would otherwise become separate
    dimension members. The ``respellings`` table lists the corrections, and ``changed_fields``
    counts the modified fields in each row.
    """
    store = Store(spark, location)
    sales_df = raw_sales(spark, data_dir)
    text_cols = [*ID_COLUMNS, *NAME_TO_ID_COLUMN]
    corrections = store.write(
        "respellings", find_spelling_corrections(sales_df, text_cols)
    )
    corrected_df = apply_spelling_corrections(
        sales_df.withColumn("_given", F.struct(*text_cols)),
        store.scan(corrections),
        text_cols,
    )
    change_count_expr = " + ".join(
        f"int(NOT {name} <=> _given.{name})" for name in text_cols
    )
    normalized_df = forward_fill_attributes(
        materialize(corrected_df), NAME_TO_ID_COLUMN, "date_id"
    ).selectExpr(*sales_df.columns, f"{change_count_expr} AS changed_fields")
    table_name = "normalized_sales"
    store.publish(
        {"respellings": corrections, table_name: store.write(table_name, normalized_df)}
    )
    return store.read(table_name)


def drop_resent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered sales, keeping the first arrival of each with its copy count."""
    return deduplicate_by_first_arrival(
        raw_sales(spark, data_dir), ["received_at", "load_no"]
    )
