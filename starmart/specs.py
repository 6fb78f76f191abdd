"""Core specifications: star schemas, input batches and change feeds."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame

# The column identifying the load that ingested a row, and the landing table for source data.
LOAD_NO, RAW = "load_no", "raw"


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per non-null natural key and stable surrogate keys.

    Attributes:
        attributes: Columns that describe a member. Conflicts within a batch resolve to the row
            with the greatest ``recency`` columns, with ties broken by the greatest attributes.
        derived: Additional columns, as SQL expressions over the natural key and the attributes.
        keep_history: False overwrites changed attributes (SCD Type 1). True closes the current
            version and inserts one with a new surrogate key (SCD Type 2).
        describe: Overrides the default conflict resolution. Reduces a batch to one row per
            member, containing the natural key and the attributes.
        combine: For Type 1, merges an attribute's stored and incoming values, for cases where
            overwriting would lose information from earlier batches.
    """

    name: str
    natural_key: str
    surrogate_key: str
    attributes: tuple[str, ...] = ()
    recency: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    keep_history: bool = False
    describe: Callable[[DataFrame], DataFrame] | None = None
    combine: Callable[[Column, Column], Column] | None = None

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def columns(self) -> list[str]:
        """The natural key, followed by the attribute and derived columns."""
        return [self.natural_key, *self.attributes, *self.derived]


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per combination of dimension members.

    Attributes:
        measures: Columns that are summed to that grain.
        partition_key: The surrogate key used to range-partition the table. Date keys increase
            over time, so a load touches few partitions.
        keys_per_partition: Width of each key range. Changing it causes a one-time table rewrite.
        derived: Additional columns, as SQL expressions over the summed measures.
        revision: An optional source column. Rows where it is non-null restate a fact instead of
            adding to it, and only the highest revision in each load is used.
        details: Optional source columns whose values are taken from that revision.
    """

    table: str
    measures: tuple[str, ...]
    partition_key: str
    keys_per_partition: int = 32
    derived: Mapping[str, str] = field(default_factory=dict)
    revision: str | None = None
    details: tuple[str, ...] = ()


@dataclass(frozen=True)
class Summary:
    """An aggregate of the fact table, updated on every load.

    ``by`` lists natural keys, or columns derived only from them, so that a stored fact never
    moves to another group.
    """

    table: str
    by: tuple[str, ...]


@dataclass(frozen=True)
class StarSchema:
    """A fact table, its dimensions, and the conformed table that feeds them.

    Attributes:
        conformed_columns: Columns that the conformed layer adds to raw rows, as SQL expressions.
    """

    conformed_table: str
    dimensions: tuple[Dimension, ...]
    fact: Fact
    conformed_columns: Mapping[str, str] = field(default_factory=dict)
    summaries: tuple[Summary, ...] = ()

    def __post_init__(self) -> None:
        scd1_keys = [d.surrogate_key for d in self.dimensions if not d.keep_history]
        if self.fact.partition_key not in scd1_keys:
            raise ValueError(
                f"the fact must be partitioned by a Type 1 key: one of {scd1_keys}"
            )
        groupable_cols = {
            name for d in self.dimensions for name in (d.natural_key, *d.derived)
        }
        for summary in self.summaries:
            if not groupable_cols.issuperset(summary.by):
                raise ValueError(
                    f"{summary.table} can only be grouped by {sorted(groupable_cols)}"
                )

    @property
    def versioned(self) -> list[Dimension]:
        """The SCD Type 2 dimensions."""
        return [dimension for dimension in self.dimensions if dimension.keep_history]

    @property
    def tables(self) -> list[str]:
        """The names of the curated tables."""
        return [spec.table for spec in (*self.dimensions, self.fact, *self.summaries)]

    @property
    def grain(self) -> list[str]:
        """The fact's key columns. Type 2 dimensions use the natural key, shared by all versions."""
        return [
            d.natural_key if d.keep_history else d.surrogate_key
            for d in self.dimensions
        ]

    @property
    def surrogate_keys(self) -> list[str]:
        return [dimension.surrogate_key for dimension in self.dimensions]

    def with_dimension(self, dimension: Dimension) -> "StarSchema":
        """Return a copy of this schema with ``dimension`` replacing the one of the same name."""
        dimensions = tuple(
            dimension if d.name == dimension.name else d for d in self.dimensions
        )
        return replace(self, dimensions=dimensions)


@dataclass(frozen=True)
class Batch:
    """Conformed rows to be loaded into a star schema as load ``load_no``.

    Attributes:
        several_loads: Whether the rows span multiple loads, identified by their ``load_no``
            column. If so, later loads overwrite the facts and attributes of earlier ones.
    """

    rows: DataFrame
    load_no: int
    several_loads: bool = False


@dataclass(frozen=True)
class ChangeFeed:
    """Column mapping for a CDC feed, whose rows may be duplicated, late or out of order.

    Attributes:
        key: The key of the member that changed.
        changed_at: When the change took effect.
        sequence: Tiebreaker for changes with the same timestamp; the highest value wins.
        attributes: The member's values after the change.
        is_delete: SQL predicate that is true for delete events.
    """

    key: str
    changed_at: str
    sequence: str
    attributes: tuple[str, ...]
    is_delete: str = "false"
