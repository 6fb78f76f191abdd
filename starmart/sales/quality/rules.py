"""Data quality rules and functional dependency checks for sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.merge import union_all
from starmart.operators.quality import (
    count_violations,
    find_dependency_violations,
    build_rule_report,
    split_by_rules,
)
from starmart.sales.data import raw_sales
from starmart.sales.model import DATE_PARTS, ID_COLUMNS, sales_rules
from starmart.sources.store import Store

FUNCTIONAL_DEPENDENCIES = {
    "branch": ("branch_id", ["branch_name"]),
    "dealer": ("dealer_id", ["dealer_name"]),
    "model": ("model_id", ["product_name"]),
    "date": ("date_id", DATE_PARTS),
}


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations and rows with duplicate composite keys in each load."""
    return build_rule_report(
        raw_sales(spark, data_dir), sales_rules(), ["load_no"], ID_COLUMNS
    )


def quarantine_bad_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate sales before loading and return the quarantined rows with all failure reasons.

    Writes the ``passed_sales``, ``quarantine`` and ``violations`` tables.
    """
    rules = sales_rules()
    store = Store(spark, location)
    passed, failed = split_by_rules(raw_sales(spark, data_dir), rules)
    tables = store.write_all({"passed_sales": passed, "quarantine": failed})
    violations = count_violations(store.scan(tables["quarantine"]), rules)
    store.publish({**tables, "violations": store.write("violations", violations)})
    return store.read("quarantine")


def member_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with conflicting names, makes or dates, and count the rows with minority values."""
    sales = raw_sales(spark, data_dir)
    return union_all(
        find_dependency_violations(sales, key, attributes).select(
            F.lit(dimension).alias("dimension"),
            F.col(key).alias("natural_id"),
            "variants",
            F.col("key_rows").alias("sale_rows"),
            "minority_rows",
        )
        for dimension, (key, attributes) in FUNCTIONAL_DEPENDENCIES.items()
    )
