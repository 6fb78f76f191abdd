"""Data cleansing, row-level validation, and quality checks on keys and values.

*Rules* map each rule name to a condition that is true for rows that violate the rule.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from starmart.functions.numbers import row_count, sum_or_zero, sums
from starmart.functions.text import concat_matching_names, trim_to_null
from starmart.operators.ordering import ordered_groups
from starmart.operators.skew import with_group_aggregates
from starmart.workspace import prepare_for_reuse

Rules = Mapping[str, Column]
REASONS = "reasons"
WHITE_SPACE = " \t\r\n"


class TotalsMismatchError(ValueError):
    """Raised when the totals of two tables do not reconcile."""


def require_equal_totals(
    df: DataFrame, expected_df: DataFrame, measures: Sequence[str]
) -> None:
    """Raise ``TotalsMismatchError`` unless each measure has the same total in both tables."""
    actual, expected = (
        table.agg(*sums(*measures)).first() for table in (df, expected_df)
    )
    if actual != expected:
        raise TotalsMismatchError(
            f"totals are {actual.asDict()}, expected {expected.asDict()}"
        )


def cleanse(df: DataFrame, trim_chars: str = WHITE_SPACE) -> DataFrame:
    """Trim string columns, convert blanks to null, and count the changes in ``changed_fields``."""
    cleansed = {
        field.name: trim_to_null(field.name, trim_chars)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    changes = [
        (~value.eqNullSafe(F.col(name))).cast("int") for name, value in cleansed.items()
    ]
    return df.withColumns({**cleansed, "changed_fields": sum(changes, F.lit(0))})


def split_by_rules(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows; invalid rows list all violated rules in ``reasons``."""
    checked = df.withColumn(REASONS, concat_matching_names(rules))
    return checked.where(F.isnull(REASONS)).drop(REASONS), checked.where(
        F.isnotnull(REASONS)
    )


def violation_counts(rules: Rules) -> list[Column]:
    """Return aggregate expressions that count the violations of each rule."""
    return [F.count_if(is_violated).alias(name) for name, is_violated in rules.items()]


def count_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the ``violations`` count per ``rule_name``, including zeros."""
    return df.agg(*violation_counts(rules)).unpivot(
        [], list(rules), "rule_name", "violations"
    )


def build_rule_report(
    df: DataFrame, rules: Rules, by: Sequence[str], unique_key: Sequence[str]
) -> DataFrame:
    """Compute violation counts and rates per group and rule in a single pass.

    An additional ``repeated_key`` rule counts every row whose ``unique_key`` is duplicated within
    its group.
    """
    per_key = df.groupBy(*by, *unique_key).agg(
        row_count("_rows"), *violation_counts(rules)
    )
    per_group = per_key.groupBy(*by).agg(
        F.sum("_rows").alias("checked_rows"),
        sum_or_zero(F.expr("if(_rows > 1, _rows, 0)")).alias("repeated_key"),
        *sums(*rules),
    )
    return per_group.unpivot(
        [*by, "checked_rows"], [*rules, "repeated_key"], "rule_name", "violations"
    ).select(
        *by,
        "rule_name",
        "checked_rows",
        "violations",
        F.try_divide("violations", "checked_rows").alias("violation_rate"),
    )


def find_dependency_violations(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return non-null keys that violate the functional dependency ``key -> attributes``.

    Null counts as an attribute value. ``minority_rows`` counts the rows that differ from the
    key's most frequent value.
    """
    return (
        df.where(F.isnotnull(key))
        .groupBy(key, *attributes)
        .agg(row_count("_rows"))
        .groupBy(key)
        .agg(
            row_count("variants"),
            F.sum("_rows").alias("key_rows"),
            (F.sum("_rows") - F.max("_rows")).alias("minority_rows"),
        )
        .where("variants > 1")
    )


def profile_columns(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the null count, exact distinct count, min, max and mode per group and column.

    All columns are profiled in one scan. Integers are compared numerically and all other types as
    strings. Ties for the mode resolve to the smallest value.
    """

    def build_value_sql(name: str) -> str:
        if isinstance(df.schema[name].dataType, IntegralType):
            return f"bigint(`{name}`), string(NULL)"
        return f"bigint(NULL), string(`{name}`)"

    # Identify columns by index rather than name to reduce shuffle size.
    stack_args = ", ".join(
        f"{idx}, {build_value_sql(name)}" for idx, name in enumerate(columns)
    )
    counts = (
        df.selectExpr(
            *by, f"stack({len(columns)}, {stack_args}) AS (_column, _number, _text)"
        )
        .groupBy(*by, "_column", "_number", "_text")
        .agg(row_count("_rows"))
        .withColumn("_shown", F.expr("coalesce(_text, string(_number))"))
    )
    non_null_filter = "FILTER (WHERE _shown IS NOT NULL)"
    return counts.groupBy(
        *by, F.lit(list(columns))[F.col("_column")].alias("column_name")
    ).agg(
        F.expr("sum(_rows) AS row_count"),
        F.expr("sum(if(_shown IS NULL, _rows, 0)) AS null_count"),
        F.expr("count(_shown) AS distinct_count"),
        F.expr("coalesce(min(_text), string(min(_number))) AS min_value"),
        F.expr("coalesce(max(_text), string(max(_number))) AS max_value"),
        F.expr(
            f"min_by(_shown, struct(-_rows, _number, _text)) {non_null_filter} AS top_value"
        ),
        F.expr(f"coalesce(max(_rows) {non_null_filter}, 0) AS top_count"),
    )


def find_duplicate_groups(
    df: DataFrame, key: str, order_by: str, text_col: str
) -> DataFrame:
    """Find groups whose ordered text duplicates a group with a smaller key, given in ``copy_of``.

    A group's fingerprint is the XOR of the 120-bit digests of its (position, text) pairs, so
    groups of any size can be compared without collecting them into a single task.
    """
    digests = df.select(key, order_by, F.unhex(F.sha2(text_col, 256)).alias("_digest"))
    indexed = ordered_groups(digests, [key], [order_by]).with_position("_position").rows
    checksums = (
        indexed.selectExpr(
            key, "sha2(concat(_digest, binary(string(_position))), 256) AS _hex"
        )
        .groupBy(key)
        .agg(
            F.expr("bit_xor(bigint(conv(substr(_hex, 1, 15), 16, 10))) AS _high"),
            F.expr("bit_xor(bigint(conv(substr(_hex, 16, 15), 16, 10))) AS _low"),
        )
    )
    return (
        with_group_aggregates(
            prepare_for_reuse(checksums), ["_high", "_low"], copy_of=F.min(key)
        )
        .where(F.col("copy_of") < F.col(key))
        .select(key, "copy_of")
    )
