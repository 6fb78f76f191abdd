"""Incremental loads with data quality checks and schema evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count, sums_or_zero
from starmart.operators.merge import union_all
from starmart.operators.quality import cleanse
from starmart.operators.skew import join_on
from starmart.plans.extracts import append_load
from starmart.plans.gate import QUARANTINE, Gate
from starmart.plans.star import Star
from starmart.sales.data import raw_sales, read_table
from starmart.sales.model import (
    FACT,
    ID_COLUMNS,
    MEASURES,
    NAME_COLUMNS,
    SALES_STAR,
    sales_rules,
)
from starmart.specs import RAW

SALES_QUALITY_GATE = Gate(cleanse=True, rules=sales_rules)


def star_gated_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Run all loads through the quality gate, and reconcile row counts by cleansed IDs.

    Invalid sales are quarantined, so they neither create surrogate keys for blank IDs nor change
    facts. Returns passed and quarantined row counts per ID combination, with its fact row if any.
    """
    star = Star(spark, SALES_STAR, location, prefix, gate=SALES_QUALITY_GATE)
    star.load(raw_sales(spark, data_dir))

    layers = {
        "passed_rows": star.conformed_history(),
        "quarantined_rows": cleanse(star.store.read(QUARANTINE).select(*ID_COLUMNS)),
    }
    flags = union_all(
        df.select(*ID_COLUMNS, F.lit(1).alias(name)) for name, df in layers.items()
    )
    fact_load = F.col("load_no").alias("fact_load")
    facts = (
        star.current().widen().select(*ID_COLUMNS, fact_load, *MEASURES, *NAME_COLUMNS)
    )
    # The gate rejects null IDs, so a plain equi-join is safe and reuses the groupBy partitioning.
    return join_on(
        flags.groupBy(*ID_COLUMNS).agg(*sums_or_zero(*layers)), facts, ID_COLUMNS
    )


def star_evolving_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Run all loads, inserting the revised sales as a wider-schema batch before the last load.

    The raw layer, conformed layer and fact table evolve to that batch's columns and decimal revenue
    without rewriting their files, and still accept the old schema. Returns every fact with its
    detail columns and its raw layer row count.
    """
    sales = raw_sales(spark, data_dir)
    revised = read_table(spark, data_dir, "revised_sales")
    load_numbers = sorted(
        load_no for (load_no,) in sales.select("load_no").distinct().collect()
    )
    batches = [sales.where(F.col("load_no") == load_no) for load_no in load_numbers]
    batches.insert(-1, revised)

    star = Star(spark, SALES_STAR, location, prefix)
    for load_no, batch in enumerate(batches, start=1):
        evolve_schema = batch is revised or batches[0] is revised
        append_load(star.store, batch, load_no, evolve_schema)
        star.load(star.store.read(RAW), evolve=evolve_schema)

    revenue = F.col("revenue").cast(revised.schema["revenue"].dataType)
    facts = star.current().widen()
    facts = facts.select(
        *ID_COLUMNS, "dealer_name", revenue, "units_sold", FACT.revision, *FACT.details
    )
    raw_counts = star.store.read(RAW).groupBy(*ID_COLUMNS).agg(row_count("raw_rows"))
    return join_on(facts, raw_counts, ID_COLUMNS, nulls_match=True)
