"""Shared helpers for document tables. Operators read only ``doc_id`` and ``text``."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from starmart.workspace import materialize

SHARD_BYTES = 8 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(rows: DataFrame) -> DataFrame:
    """Materialize a shuffle-heavy step and trigger shuffle file cleanup before the next step."""
    materialized = materialize(rows)
    # Spark deletes shuffle files only once the plan that made them has been garbage collected.
    rows.sparkSession._jvm.System.gc()
    return materialized


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each query's shuffle files as soon as it ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def clean_text_column() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, a non-null ``text`` and ``extra_cols``, to avoid name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"), clean_text_column().alias("text"), *extra_cols
    )


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts``, drop null ids and keep the lexicographically largest text per id."""
    texts = select_texts(docs).where(F.col("doc_id").isNotNull())
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return texts
    return materialize(texts.groupBy("doc_id").agg(F.max("text").alias("text")))


def resolve_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per labelled document. Conflicting labels resolve to 1."""
    return (
        labels.where(F.col("label").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )


def sample_by_hash(rows: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows, ordered by row hash."""
    return rows.orderBy(F.xxhash64(*rows.columns), *rows.columns).limit(max_rows)


@dataclass(frozen=True)
class Shards:
    """Hash partitioning of documents into balanced shards that fit in a task's memory.

    The number of shards grows with the corpus. A document's shard does not depend on how the input
    is partitioned, and neither a hot source nor a group of duplicates causes skew.
    """

    count: int

    @classmethod
    def sized_for(cls, texts: DataFrame, shard_bytes: int) -> "Shards":
        """Choose the shard count so that each shard holds about ``shard_bytes`` of rows."""
        total_bytes = texts.agg(
            F.sum(F.octet_length("text").cast("long") + 16)
        ).first()[0]
        return cls(math.ceil((total_bytes or 1) / shard_bytes))

    def of(self, *keys: str) -> Column:
        """Return a row's shard number, computed by hashing ``keys``."""
        return F.pmod(F.xxhash64(*keys), F.lit(self.count))

    def group(self, rows: DataFrame, *keys: str) -> GroupedData:
        """Add a ``shard`` column to ``rows`` and group by it."""
        return rows.withColumn("shard", self.of(*keys)).groupBy("shard")
