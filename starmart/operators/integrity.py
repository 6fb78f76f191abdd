"""Integrity checks and repair for a star schema with unenforced key constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count, sum_or_zero, sums
from starmart.operators.dimensions import deduplicate_members, build_key_map
from starmart.operators.facts import StarTables
from starmart.operators.merge import union_all
from starmart.operators.schema import derive_columns
from starmart.operators.skew import lookup, lookup_each
from starmart.specs import Dimension
from starmart.workspace import prepare_for_reuse

KEY_MAPPING = "key_mapping"


def audit_star(star: StarTables) -> DataFrame:
    """Return the ``findings`` count per ``subject`` and ``check_name``, including zeros."""
    checks = [
        _unpivot_findings(dimension.name, counts)
        for dimension in star.schema.dimensions
        for counts in (
            _check_natural_keys(star, dimension),
            _check_foreign_keys(star, dimension),
        )
    ]
    key_counts = star.fact.groupBy(*star.schema.surrogate_keys).agg(row_count("facts"))
    duplicate_counts = key_counts.selectExpr("count_if(facts > 1) AS repeated_keys")
    return union_all([*checks, _unpivot_findings("fact", duplicate_counts)])


def _check_natural_keys(star: StarTables, dimension: Dimension) -> DataFrame:
    natural_key = F.col(dimension.natural_key).alias("id")
    key_counts = star.members(dimension).groupBy(natural_key).agg(row_count("members"))
    return key_counts.agg(
        sum_or_zero(F.expr("if(id IS NULL, members, 0)")).alias("null_ids"),
        F.expr("count_if(id IS NOT NULL AND members > 1)").alias("repeated_ids"),
    )


def _check_foreign_keys(star: StarTables, dimension: Dimension) -> DataFrame:
    key = F.col(dimension.surrogate_key)
    fact_keys = star.fact.groupBy(key.alias("used")).agg(row_count("facts"))
    dimension_keys = star.members(dimension).select(key.alias("held"))
    orphan_count = F.expr("if(used IS NOT NULL AND held IS NULL, facts, 0)")
    return fact_keys.join(dimension_keys, F.expr("used = held"), "full").agg(
        F.expr("count_if(facts IS NULL)").alias("unused_members"),
        sum_or_zero(F.expr("if(used IS NULL, facts, 0)")).alias("null_keys"),
        sum_or_zero(orphan_count).alias("orphan_facts"),
    )


def _unpivot_findings(subject: str, counts: DataFrame) -> DataFrame:
    return counts.unpivot(
        F.lit(subject).alias("subject"), counts.columns, "check_name", "findings"
    )


def flag_orphan_facts(star: StarTables) -> DataFrame:
    """Add ``broken_link`` to the facts: true if a non-null foreign key has no dimension member.

    Orphan keys are computed first. There are usually few, which avoids shuffling the fact table.
    """

    def find_orphan_keys(dimension: Dimension) -> DataFrame:
        key = dimension.surrogate_key
        fact_keys = star.fact.select(key).dropna().distinct()
        orphan_keys = fact_keys.join(
            star.members(dimension).select(key), key, "left_anti"
        )
        return prepare_for_reuse(
            orphan_keys.withColumn(f"_orphan_{dimension.name}", F.lit(True))
        )

    dimensions = star.schema.dimensions
    flagged = lookup_each(
        star.fact, {d.surrogate_key: find_orphan_keys(d) for d in dimensions}
    )
    is_orphan_sql = " OR ".join(f"_orphan_{d.name} IS NOT NULL" for d in dimensions)
    return flagged.selectExpr(*star.fact.columns, f"{is_orphan_sql} AS broken_link")


def repair_star(star: StarTables) -> dict[str, DataFrame]:
    """Repair a star schema with Type 1 dimensions and return its tables plus ``key_mapping``.

    Members are deduplicated by natural key, keeping the smallest surrogate key, and those with a
    null natural key are dropped. Foreign keys are remapped to the surviving members and orphan
    keys become null. Facts are then summed per key combination, with a ``merged_rows`` count.
    """
    dimensions = star.schema.dimensions
    fact = star.schema.fact
    keys = star.schema.surrogate_keys
    key_maps = {
        d.surrogate_key: _build_surviving_key_map(star.members(d), d)
        for d in dimensions
    }
    merged = (
        lookup_each(
            star.fact, {key: key_maps[key].toDF(key, f"_new_{key}") for key in keys}
        )
        .groupBy(*(F.col(f"_new_{key}").alias(key) for key in keys))
        .agg(*sums(*fact.measures), row_count("merged_rows"))
    )
    facts = derive_columns(merged, fact.derived)
    key_mapping = union_all(
        key_maps[d.surrogate_key].select(F.lit(d.name).alias("dimension"), "*")
        for d in dimensions
    )
    return {
        **{d.table: deduplicate_members(star.members(d), d) for d in dimensions},
        fact.table: facts.select(*keys, *fact.measures, *fact.derived, "merged_rows"),
        KEY_MAPPING: key_mapping.where("NOT old_key <=> surviving_key"),
    }


def _build_surviving_key_map(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each member's ``old_key`` to its ``surviving_key`` (null if it has no natural key)."""
    key = dimension.surrogate_key
    surviving_keys = build_key_map(members, dimension).withColumnRenamed(
        key, "surviving_key"
    )
    key_map = lookup(members, surviving_keys, [dimension.natural_key])
    return prepare_for_reuse(
        key_map.select(F.col(key).alias("old_key"), "surviving_key")
    )
