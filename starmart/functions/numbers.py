"""Numeric expressions and aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null if it is invalid.

    Integers must consist of an optional sign and ASCII digits. A plain cast would also accept
    padding and control characters.
    """
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), value)
    return value


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change relative to ``previous``; null if ``previous`` is null or zero."""
    return F.try_divide(current - previous, previous)


def row_count(name: str) -> Column:
    """Count rows, aliasing the result as ``name``."""
    return F.count("*").alias(name)


def sums(*columns: str) -> list[Column]:
    """Sum each column, keeping its name; an all-null column sums to null."""
    return [F.sum(column).alias(column) for column in columns]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, treating null as 0."""
    return F.zeroifnull(F.sum(column))


def sums_or_zero(*columns: str) -> list[Column]:
    """Sum each column, keeping its name and treating null as 0."""
    return [sum_or_zero(column).alias(column) for column in columns]


def overflow_safe_sum(column: str) -> Column:
    """Sum as a wide decimal to avoid overflow in the grand totals used to compute shares."""
    return F.sum(F.col(column).cast("decimal(38,6)")).cast("double")


def clip(value: Column, bound: float) -> Column:
    """Clamp a value to ``[-bound, bound]``, preserving nulls."""
    return F.when(value > bound, bound).when(value < -bound, -bound).otherwise(value)
