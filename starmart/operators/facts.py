"""Fact table operations: surrogate key lookup, aggregation and denormalization."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count, sums, sums_or_zero
from starmart.operators.dimensions import build_key_map
from starmart.operators.merge import get_latest_rows
from starmart.operators.schema import derive_columns
from starmart.operators.skew import lookup, lookup_each, needs_shuffle
from starmart.specs import LOAD_NO, Batch, Dimension, Fact, StarSchema, Summary
from starmart.workspace import (
    broadcast_threshold,
    input_bytes,
    is_small,
    materialize,
    prepare_for_reuse,
)

FACT_ROWS, LAST_LOAD = "fact_rows", "last_load"
# Prime, so that keys allocated with a fixed stride do not all map to the same partition.
MAX_FACT_RANGES = 4093
MOST_BROADCAST_KEY_BYTES = 128 << 20
# Per-entry overhead of Spark's hash table, excluding the two copies of the natural key.
_BYTES_PER_KEY = 72


@dataclass(frozen=True)
class StarTables:
    """A snapshot of a star schema's tables, keyed by table name."""

    schema: StarSchema
    tables: Mapping[str, DataFrame]

    @property
    def fact(self) -> DataFrame:
        return self.tables[self.schema.fact.table]

    def members(self, dimension: Dimension) -> DataFrame:
        return self.tables[dimension.table]

    def resolve_keys(self, df: DataFrame) -> DataFrame:
        """Add each dimension's surrogate key, or null if the natural key is null or unmatched."""
        dimensions = self.schema.dimensions
        key_maps = {
            d.natural_key: build_key_map(self.members(d), d) for d in dimensions
        }
        broadcast_keys = [
            d.natural_key for d in dimensions if self._has_light_keys(d, df)
        ]
        return lookup_each(df, key_maps, broadcast=broadcast_keys)

    def _has_light_keys(self, dimension: Dimension, df: DataFrame) -> bool:
        """Return whether to broadcast a large dimension's key map to avoid shuffling ``df``."""
        dim_df = self.members(dimension)
        if broadcast_threshold(df.sparkSession) <= 0 or not needs_shuffle(df, dim_df):
            return False
        if input_bytes(dim_df) > input_bytes(df):
            return False
        key_bytes = (
            2 * F.octet_length(F.col(dimension.natural_key).cast("string"))
            + _BYTES_PER_KEY
        )
        return (
            dim_df.agg(F.sum(key_bytes)).first()[0] or 0
        ) <= MOST_BROADCAST_KEY_BYTES

    def widen(
        self, *dimensions: Dimension, facts: DataFrame | None = None
    ) -> DataFrame:
        """Denormalize the facts by left joining the given dimensions (all by default).

        Facts with a null or unmatched key are kept, with nulls in that dimension's columns.
        """
        dim_lookups = {
            d.surrogate_key: derive_columns(self.members(d), d.derived).select(
                d.surrogate_key, *d.columns
            )
            for d in dimensions or self.schema.dimensions
        }
        return lookup_each(self.fact if facts is None else facts, dim_lookups)

    def totals(self, *dimensions: Dimension) -> DataFrame:
        """Pre-aggregate ``fact_rows`` and the measures by the given dimensions' surrogate keys.

        This reduces the rows a report has to join and expand. A fact table small enough to
        broadcast is not worth the shuffle and is left unaggregated, so callers should still sum
        the result after ``widen``.
        """
        keys = [d.surrogate_key for d in dimensions]
        measures = self.schema.fact.measures
        if is_small(self.fact):
            return self.fact.select(
                *keys, F.lit(1).cast("long").alias(FACT_ROWS), *measures
            )
        return materialize(
            self.fact.groupBy(*keys).agg(row_count(FACT_ROWS), *sums(*measures))
        )

    def with_grain(self, facts: DataFrame) -> DataFrame:
        """Join any versioned dimensions so that the facts have all their grain columns."""
        versioned_dims = self.schema.versioned
        return self.widen(*versioned_dims, facts=facts) if versioned_dims else facts

    def facts_behind(
        self, cells: DataFrame, dims_by_column: Mapping[str, Dimension]
    ) -> DataFrame:
        """Drill through from report cells to their facts, adding the cell and dimension columns.

        ``dims_by_column`` maps each column that identifies a cell to its dimension. Dimensions are
        first filtered to the members in those cells, which usually lets Spark broadcast them.
        """
        tables = dict(self.tables)
        for column, dimension in dims_by_column.items():
            dim_df = derive_columns(tables[dimension.table], dimension.derived)
            values = cells.select(column).distinct()
            tables[dimension.table] = prepare_for_reuse(
                lookup(dim_df, values, [column], "left_semi")
            )
        dimensions = {
            dimension.name: dimension for dimension in dims_by_column.values()
        }
        facts = StarTables(self.schema, tables).widen(*dimensions.values())
        return lookup(facts, cells, list(dims_by_column), "inner")


def aggregate_batch_facts(batch: Batch, star: StarTables) -> DataFrame:
    """Aggregate a batch to one fact per key combination. Dimensions must be loaded first."""
    fact = star.schema.fact
    keys = star.schema.surrogate_keys
    version_cols = [LOAD_NO] * batch.several_loads + _existing_columns(
        batch.rows, fact.revision
    )
    detail_aggs = [
        F.max(name).alias(name) for name in _existing_columns(batch.rows, *fact.details)
    ]
    resolved_df = star.resolve_keys(batch.rows)
    facts = resolved_df.groupBy(*keys, *version_cols).agg(
        *sums(*fact.measures), *detail_aggs
    )
    if version_cols:
        facts = get_latest_rows(facts, keys, version_cols)
    if not batch.several_loads:
        facts = facts.withColumn(LOAD_NO, F.lit(batch.load_no))
    return select_fact_columns(facts, star.schema)


def select_fact_columns(facts: DataFrame, schema: StarSchema) -> DataFrame:
    """Select the stored columns: measures, derived columns, keys, load number and any details."""
    fact = schema.fact
    load_no = F.col(LOAD_NO) if LOAD_NO in facts.columns else F.lit(None)
    return derive_columns(facts, fact.derived).select(
        *fact.measures,
        *fact.derived,
        *schema.surrogate_keys,
        load_no.cast("int").alias(LOAD_NO),
        *_existing_columns(facts, fact.revision, *fact.details),
    )


def _existing_columns(df: DataFrame, *names: str | None) -> list[str]:
    return [name for name in names if name in df.columns]


def fact_range_sql(fact: Fact) -> str:
    """Return SQL for the range bucket of a fact's partition key, or -1 for a null key.

    Buckets wrap modulo ``MAX_FACT_RANGES`` to bound the partition count when keys are sparse.
    """
    key_range = f"`{fact.partition_key}` div {fact.keys_per_partition}"
    return f"coalesce(int(pmod({key_range}, {MAX_FACT_RANGES})), -1)"


def refresh_summary(
    summary_df: DataFrame | None,
    written_facts: DataFrame,
    replaced_facts: DataFrame,
    star: StarTables,
    summary: Summary,
) -> DataFrame:
    """Incrementally refresh a summary by adding written facts and subtracting replaced ones."""
    measures = star.schema.fact.measures
    keys = star.schema.surrogate_keys

    def to_deltas(facts: DataFrame, sign: int) -> DataFrame:
        signed_measures = [f"{sign} * `{name}` AS `{name}`" for name in measures]
        return facts.selectExpr(
            *keys,
            f"{sign}L AS {FACT_ROWS}",
            *signed_measures,
            f"{LOAD_NO} AS {LAST_LOAD}",
        )

    deltas = star.widen(
        *_dimensions_with_columns(star.schema, summary.by),
        facts=to_deltas(written_facts, 1).unionByName(to_deltas(replaced_facts, -1)),
    ).select(*summary.by, FACT_ROWS, *measures, LAST_LOAD)
    combined_df = deltas if summary_df is None else summary_df.unionByName(deltas)
    return combined_df.groupBy(*summary.by).agg(
        *sums_or_zero(FACT_ROWS, *measures), F.max(LAST_LOAD).alias(LAST_LOAD)
    )


def _dimensions_with_columns(
    schema: StarSchema, columns: Sequence[str]
) -> list[Dimension]:
    return [d for d in schema.dimensions if set(d.columns) & set(columns)]
