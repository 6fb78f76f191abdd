"""Standardize the spelling of IDs and names, and forward-fill missing names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count, sums
from starmart.functions.text import normalize_text
from starmart.operators.skew import lookup, lookup_each
from starmart.workspace import materialize, prepare_for_reuse


def find_spelling_corrections(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``column_name``, ``spelling``, ``replacement`` and ``row_count`` of each correction.

    Values are normalized and grouped case-insensitively. The most frequent variant in each group is
    the canonical spelling, with ties going to the smallest. Each distinct value is processed once.
    """
    spellings = df.unpivot([], list(columns), "column_name", "spelling").dropna()
    spellings = spellings.groupBy("column_name", "spelling").agg(row_count("row_count"))
    normalized = materialize(
        spellings.withColumn("_tidy", normalize_text(F.col("spelling")))
    )
    normalized = normalized.withColumn("_folded", F.lower("_tidy"))
    canonical = (
        normalized.groupBy("column_name", "_folded", "_tidy")
        .agg(*sums("row_count"))
        .groupBy("column_name", "_folded")
        .agg(F.expr("min_by(_tidy, struct(-row_count, _tidy)) AS replacement"))
    )
    return (
        normalized.join(canonical, ["column_name", "_folded"], "left")
        .where("NOT spelling <=> replacement")
        .select("column_name", "spelling", "replacement", "row_count")
    )


def apply_spelling_corrections(
    df: DataFrame, corrections: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply the stored output of ``find_spelling_corrections`` to the given columns."""
    lookup_tables = {
        name: corrections.where(F.col("column_name") == name).select(
            F.col("spelling").alias(name), F.struct("replacement").alias(f"_new_{name}")
        )
        for name in columns
    }
    corrected_columns = {
        name: F.expr(f"if(`_new_{name}` IS NULL, `{name}`, `_new_{name}`.replacement)")
        for name in columns
    }
    return (
        lookup_each(df, lookup_tables)
        .withColumns(corrected_columns)
        .select(*df.columns)
    )


def forward_fill_attributes(
    df: DataFrame, id_columns: Mapping[str, str], period_col: str
) -> DataFrame:
    """Fill null attributes with the member's last known value as of the row's period.

    ``id_columns`` maps each attribute to its ID column. The maximum value within a period is used.
    Rows with a null ID or period are neither filled nor used to fill others. The window runs over
    one row per member and period, and only rows with null attributes are joined. ``df`` is scanned
    several times.
    """
    has_nulls = F.expr(
        " OR ".join(f"`{attribute}` IS NULL" for attribute in id_columns)
    )
    filled = incomplete = prepare_for_reuse(df.where(has_nulls))
    for attribute, id_col in id_columns.items():
        keys = [id_col, period_col]
        fill_window = Window.partitionBy(id_col).orderBy(period_col)
        fill_values = (
            df.dropna(subset=keys)
            .groupBy(*keys)
            .agg(
                F.max(attribute).alias("_known"),
                F.bool_or(F.isnull(attribute)).alias("_is_wanted"),
            )
            .withColumn("_known", F.last("_known", ignorenulls=True).over(fill_window))
            .where("_is_wanted")
            .drop("_is_wanted")
        )
        joined = lookup(filled, fill_values, keys, sample_from=incomplete)
        filled = joined.withColumn(attribute, F.coalesce(attribute, "_known")).drop(
            "_known"
        )
    return df.where(~has_nulls).unionByName(filled)
