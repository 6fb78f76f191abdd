"""Strict parsing of CSV extracts with one record per line.

Spark's CSV reader is permissive: it accepts malformed quotes and non-ASCII digits.
Accounting extracts must be parsed exactly or rejected, so files are read as
lines of text, which keeps them splittable, and validated with column expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.text import parse_csv_line, normalize_name
from starmart.operators.schema import BAD_COLUMNS, cast_string_columns

LINE, REASON = "line_text", "reason"
BAD_SHAPE, BAD_NUMBER = "bad_shape", "bad_number"
VERDICT = "verdict"
FIRST_MISMATCH = "first_mismatch"
OK = "ok"


@dataclass(frozen=True)
class HeaderCheck:
    """Validates a CSV header against the expected column names or their ``aliases``.

    A header is split at every comma. ASCII case is ignored, and so are spaces, double quotes and
    byte order marks around a name.
    """

    aliases: Mapping[str, str] = field(default_factory=dict)

    def findings(self, header: Column, expected: Sequence[str]) -> dict[str, Column]:
        """Return the ``verdict`` and the 1-based ``first_mismatch`` position (null if ``ok``).

        Failure verdicts, by precedence, are ``no_header``, ``missing``, ``extra``, ``reordered``.
        """

        def canonicalize(name: Column) -> Column:
            normalized = normalize_name(F.btrim(name, F.lit(' "\ufeff')), ignored="")
            aliased = [
                F.when(normalized == k.lower(), v.lower())
                for k, v in self.aliases.items()
            ]
            return F.coalesce(*aliased, normalized, F.lit(""))

        actual_names = F.transform(F.split(header, ","), canonicalize)
        expected_names = F.lit([name.lower() for name in expected])
        verdict = (
            F.when(~F.arrays_overlap(actual_names, expected_names), "no_header")
            .when(F.size(F.array_except(expected_names, actual_names)) > 0, "missing")
            .when(F.size(actual_names) > len(expected), "extra")
            .when(actual_names != expected_names, "reordered")
            .otherwise(OK)
        )
        matches = F.zip_with(actual_names, expected_names, lambda x, y: x.eqNullSafe(y))
        first_mismatch = F.nullifzero(F.array_position(matches, False)).cast("int")
        return {VERDICT: verdict, FIRST_MISMATCH: first_mismatch}


def is_blank_line() -> Column:
    """Return whether the line is empty or contains only spaces."""
    return F.trim(LINE) == ""


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text``, adding the typed columns of ``schema`` and a rejection ``reason``.

    The reason is null for a valid line, ``bad_shape`` for malformed quotes or a wrong field
    count, and ``bad_number`` for a field that cannot be cast to its type. Empty fields become
    null, and values are not trimmed.
    """
    # Wrap the parse in a generator so it runs once per line. With a plain projection, a
    # downstream filter would re-evaluate it for every field it references.
    parsed = lines.select(
        "*", F.explode(F.array(parse_csv_line(F.col(LINE)))).alias("_fields")
    )
    field_exprs = [
        f"nullif(get(_fields, {i}), '') AS `{name}`"
        for i, name in enumerate(schema.names)
    ]
    reason = F.when(~F.array_size("_fields").eqNullSafe(len(schema)), BAD_SHAPE).when(
        F.isnotnull(BAD_COLUMNS), BAD_NUMBER
    )
    typed = cast_string_columns(parsed.selectExpr("*", *field_exprs), schema)
    return typed.select(*lines.columns, *schema.names, reason.alias(REASON))
