"""Derived columns, type casting, schema enforcement and schema evolution."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from starmart.functions.numbers import strict_cast
from starmart.functions.text import concat_matching_names, trim_to_null

BAD_COLUMNS = "bad_columns"

# Decimal digits in the largest value of each integer type.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_DOUBLE_PRECISION_DIGITS = 15


class SchemaError(ValueError):
    """Raised when a batch's columns or types are incompatible with the table schema."""


def derive_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def change_types(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast the named columns, preserving the other columns and the column order."""
    require_columns([name for name in df.columns if name in types], list(types))
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    )


def require_columns(actual: Sequence[str], expected: Sequence[str]) -> None:
    """Raise ``SchemaError`` unless ``actual`` has exactly the expected names, in any order."""
    missing = sorted(Counter(expected) - Counter(actual))
    unknown = sorted(Counter(actual) - Counter(expected))
    if missing or unknown:
        raise SchemaError(f"missing columns: {missing}; unknown columns: {unknown}")


def _non_string_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if not isinstance(field.dataType, StringType)]


def cast_string_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast strings to ``schema``. Failed casts become null and are listed in ``bad_columns``."""
    casts, failures = {}, {}
    for field in _non_string_fields(schema):
        raw_value = F.col(field.name)
        casts[field.name] = strict_cast(raw_value, field.dataType)
        failures[field.name] = F.isnotnull(raw_value) & F.isnull(casts[field.name])
    return df.withColumns({**casts, BAD_COLUMNS: concat_matching_names(failures)})


def apply_schema(batch: DataFrame, schema: StructType) -> DataFrame:
    """Like ``cast_string_columns``, but trim the values being cast and treat blanks as null."""
    trimmed = {
        field.name: trim_to_null(field.name) for field in _non_string_fields(schema)
    }
    return cast_string_columns(batch.withColumns(trimmed), schema)


def split_by_schema(
    batch: DataFrame, schema: StructType, carry: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split a string batch into typed rows and rejects with their raw values and ``bad_columns``.

    Columns are matched by name. The batch must have exactly the ``schema`` columns plus the
    ``carry`` passthrough columns; a missing or unknown column raises ``SchemaError``.
    """
    columns = [*carry, *schema.names]
    require_columns(batch.columns, columns)
    checked = apply_schema(batch.withColumn("_original", F.struct(*columns)), schema)
    return (
        checked.where(F.isnull(BAD_COLUMNS)).select(*columns),
        checked.where(F.isnotnull(BAD_COLUMNS)).select("_original.*", BAD_COLUMNS),
    )


def is_lossless_cast(old: DataType, new: DataType) -> bool:
    """Return whether every value of type ``old`` is exactly representable in type ``new``."""
    if old.simpleString() == new.simpleString():
        return True
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return is_lossless_cast(old.elementType, new.elementType)
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        return (
            new.scale >= old.scale
            and new.precision - new.scale >= old.precision - old.scale
        )
    if isinstance(old, IntegralType):
        digits = _INTEGER_DIGITS[old]
        if isinstance(new, IntegralType):
            return _INTEGER_DIGITS[new] >= digits
        if isinstance(new, DecimalType):
            return new.precision - new.scale >= digits
        return new == DoubleType() and digits <= _DOUBLE_PRECISION_DIGITS
    return (old, new) == (FloatType(), DoubleType())


def align_to_batch(
    target: DataFrame, batch_schema: StructType, evolve: bool = False
) -> DataFrame:
    """Align ``target`` to the schema of an incoming batch before a merge.

    The schemas must match unless ``evolve`` is set, which allows new columns (null in existing
    rows) and type widening. Dropped columns and narrower or incompatible types always raise.
    """
    added = (
        [field for field in batch_schema if field.name not in target.columns]
        if evolve
        else []
    )
    require_columns(
        batch_schema.names, target.columns + [field.name for field in added]
    )
    changes = {field.name: F.lit(None).cast(field.dataType) for field in added}
    for field in target.schema:
        old = field.dataType
        new = batch_schema[field.name].dataType
        if old.simpleString() != new.simpleString():
            if not (evolve and is_lossless_cast(old, new)):
                raise SchemaError(
                    f"{field.name} cannot go from {old.simpleString()} to {new.simpleString()}"
                )
            changes[field.name] = F.col(field.name).cast(new)
    return target.withColumns(changes)


def merge_schemas(*schema_ddls: str) -> str:
    """Merge DDL schemas, keeping columns in order of appearance with their widest type."""
    if len(set(schema_ddls)) == 1:
        return schema_ddls[0]
    types: dict[str, DataType] = {}
    for field in (field for ddl in schema_ddls for field in StructType.fromDDL(ddl)):
        old = types.setdefault(field.name, field.dataType)
        new = field.dataType
        if is_lossless_cast(old, new):
            types[field.name] = new
        elif not is_lossless_cast(new, old):
            raise SchemaError(
                f"{field.name} is {old.simpleString()} and {new.simpleString()}"
            )
    return StructType([StructField(*field) for field in types.items()]).toDDL()


def align_to_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Cast ``df`` to an equal or wider DDL schema, filling missing columns with null."""
    if df.schema.toNullable().toDDL() == schema_ddl:
        return df
    casts = {
        field.name: (
            F.col(field.name) if field.name in df.columns else F.lit(None)
        ).cast(field.dataType)
        for field in StructType.fromDDL(schema_ddl)
    }
    return df.select(*(value.alias(name) for name, value in casts.items()))
