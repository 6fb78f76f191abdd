"""Window functions that scale to groups of any size.

A standard window sorts each group in a single task, which fails on heavily skewed data. Here rows
are range-partitioned into evenly sized *slices*. The window runs within each slice, and per-slice
summaries carry values across slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.operators.skew import join_on, shuffle_partition_count
from starmart.workspace import is_tiny, materialize

_SLICE, _WHOLE_TABLE = "_slice", "_whole_table"


def ordered_groups(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> "OrderedGroups":
    """Order the rows within each group; an empty ``by`` treats the whole table as one group.

    ``order_by`` must be unique within a group, because ties cannot be split across slices.
    """
    if by and is_tiny(df):
        return OrderedGroups(df, tuple(by), tuple(order_by), sliced=False)
    sliced = df.repartitionByRange(*by, *order_by).withColumn(
        _SLICE, F.spark_partition_id()
    )
    if not by:
        sliced = sliced.withColumn(_WHOLE_TABLE, F.lit(True))
        by = [_WHOLE_TABLE]
    # Range boundaries are sampled, so materialize to give all consumers the same partitioning.
    return OrderedGroups(materialize(sliced), tuple(by), tuple(order_by), sliced=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Chainable window operations over ordered groups. Read the result from ``rows``.

    Attributes:
        sliced: False if the input is small enough for standard windows.
        placed: Whether an earlier step has already repartitioned the rows by slice.
    """

    frame: DataFrame
    by: tuple[str, ...]
    order: tuple[Column | str, ...]
    sliced: bool
    placed: bool = False

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE, _WHOLE_TABLE)

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter the rows used by subsequent steps."""
        return replace(self, frame=self.frame.where(condition))

    def with_position(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        return self.with_sums(running={name: F.lit(1)})

    def with_sums(
        self,
        running: dict[str, Column | str],
        whole: dict[str, Column | str] | None = None,
    ) -> "OrderedGroups":
        """Add cumulative sums (``running``) and group totals (``whole``) of non-null values."""
        whole = whole or {}
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        local_sums = {
            name: F.sum(value).over(
                self._within.rowsBetween(start, end if name in whole else 0)
            )
            for name, value in {**running, **whole}.items()
        }
        if not self.sliced:
            return replace(self, frame=self.frame.withColumns(local_sums))

        def sum_other_slices(name: str) -> Column:
            if name not in whole:
                return F.sum(name).over(self._across.rowsBetween(start, -1))
            group_total = F.sum(name).over(self._across.rowsBetween(start, end))
            return F.nullifzero(group_total - F.col(name))

        joined = self._with_carried(
            {name: F.sum(value) for name, value in {**running, **whole}.items()},
            {name: sum_other_slices(name) for name in local_sums},
        )
        totals = {
            name: col + F.zeroifnull(_carry_column_name(name))
            for name, col in local_sums.items()
        }
        summed = joined.withColumns(totals).drop(*map(_carry_column_name, local_sums))
        return replace(self, frame=summed, placed=True)

    def with_previous(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add the lag of a non-null ``value``. Requires ordering by plain column names."""
        return self._with_neighbour(name, value, steps_back=1)

    def with_next(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add the lead of a non-null ``value``. Requires ordering by plain column names."""
        return self._with_neighbour(name, value, steps_back=-1)

    def _with_neighbour(
        self, name: str, value: Column | str, steps_back: int
    ) -> "OrderedGroups":
        local_lag = F.lag(value, steps_back).over(self._within)
        if not self.sliced:
            return replace(self, frame=self.frame.withColumn(name, local_lag))
        boundary_agg = F.max_by if steps_back > 0 else F.min_by
        joined = self._with_carried(
            {name: boundary_agg(value, F.struct(*self.order))},
            {name: F.lag(name, steps_back).over(self._across)},
        )
        filled = joined.withColumn(
            name, F.coalesce(local_lag, _carry_column_name(name))
        )
        return replace(self, frame=filled.drop(_carry_column_name(name)), placed=True)

    def _with_carried(
        self, slice_aggs: dict[str, Column], carries: dict[str, Column]
    ) -> DataFrame:
        """Join each row to the values carried over from the other slices of its group."""
        join_keys = [*self.by, _SLICE]
        carry_df = (
            self.frame.groupBy(*join_keys)
            .agg(*(agg.alias(name) for name, agg in slice_aggs.items()))
            .select(
                *join_keys,
                *(col.alias(_carry_column_name(name)) for name, col in carries.items()),
            )
            .where(
                " OR ".join(
                    f"{_carry_column_name(name)} IS NOT NULL" for name in carries
                )
            )
        )
        df = self.frame
        if not self.placed:
            df = df.repartitionById(shuffle_partition_count(df), _SLICE)
        # Only a slice's first and last groups can span slices, so the broadcast has at most two
        # rows per slice.
        return join_on(df, F.broadcast(carry_df), join_keys, nulls_match=True)

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self.by, *([_SLICE] if self.sliced else [])).orderBy(
            *self.order
        )

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(_SLICE)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
