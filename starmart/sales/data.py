"""Readers for the sales jobs' input tables, stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.facts import StarTables
from starmart.operators.schema import derive_columns
from starmart.operators.skew import lookup
from starmart.sales.model import (
    BRANCH,
    DATE,
    DEALER,
    FACT,
    MODEL,
    SALES_STAR,
    sale_date,
)
from starmart.sources.parquet import read_parquet

SCHEMAS = {
    "raw_sales": """branch_id STRING, dealer_id STRING, model_id STRING, revenue BIGINT,
        units_sold BIGINT, date_id STRING, sale_day INT, sale_month INT, sale_year INT,
        branch_name STRING, dealer_name STRING, product_name STRING, load_no INT,
        received_at TIMESTAMP_NTZ""",
    "extract_lines": "file_id BIGINT, line_no INT, line_text STRING",
    "dealer_changes": """change_id BIGINT, dealer_id STRING, change_type STRING,
        changed_at TIMESTAMP_NTZ, dealer_name STRING, tier STRING, successor_id STRING,
        load_no INT""",
    "stored_branches": "dim_branch_key BIGINT, branch_id STRING, branch_name STRING",
    "stored_dealers": "dim_dealer_key BIGINT, dealer_id STRING, dealer_name STRING",
    "stored_models": "dim_mod_key BIGINT, model_id STRING",
    "stored_dates": "dim_date_key BIGINT, date_id STRING",
    "stored_facts": """revenue BIGINT, units_sold BIGINT, dim_branch_key BIGINT,
        dim_dealer_key BIGINT, dim_mod_key BIGINT, dim_date_key BIGINT""",
    "branch_regions": "branch_id STRING, region_id BIGINT",
    "sales_regions": "region_id BIGINT, parent_id BIGINT, region_name STRING",
}

_STORED_STAR_TABLES = {
    BRANCH.table: "stored_branches",
    DEALER.table: "stored_dealers",
    MODEL.table: "stored_models",
    DATE.table: "stored_dates",
    FACT.table: "stored_facts",
}


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    path = _path(data_dir, name)
    return (
        read_parquet(spark, SCHEMAS[name], path)
        if name in SCHEMAS
        else spark.read.parquet(path)
    )


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw layer: one row per reported sale, with no cleansing applied."""
    return read_table(spark, data_dir, "raw_sales")


def read_dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales that have a valid date, adding a ``sale_date`` column."""
    dated_df = raw_sales(spark, data_dir).withColumn("sale_date", sale_date())
    return dated_df.where("sale_date IS NOT NULL")


def read_priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales with positive revenue and units, adding the conformed layer's columns."""
    priced_df = raw_sales(spark, data_dir).where("revenue > 0 AND units_sold > 0")
    return derive_columns(priced_df, SALES_STAR.conformed_columns)


def with_region(sales_df: DataFrame, data_dir: str) -> DataFrame:
    """Look up ``region_id`` by branch; unmatched rows get null."""
    return lookup(
        sales_df,
        read_table(sales_df.sparkSession, data_dir, "branch_regions"),
        ["branch_id"],
    )


def read_stored_star(spark: SparkSession, data_dir: str) -> StarTables:
    """Read the star written by earlier loads. Only its surrogate keys are guaranteed unique."""
    tables = {
        table: read_table(spark, data_dir, name)
        for table, name in _STORED_STAR_TABLES.items()
    }
    return StarTables(SALES_STAR, tables)


def stored_star_paths(data_dir: str) -> dict[str, str]:
    """Return the path of each table in the stored star."""
    return {table: _path(data_dir, name) for table, name in _STORED_STAR_TABLES.items()}
