"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count
from starmart.operators.ordering import ordered_groups
from starmart.operators.skew import join_on, lookup, repeat_rows
from starmart.workspace import materialize


def _row_hash(columns: Sequence[str]) -> Column:
    """Return a 128-bit row hash. Null flags are included because ``xxhash64`` skips nulls."""
    is_null = [F.isnull(name) for name in columns]
    hashes = (
        F.xxhash64(F.lit(salt), *is_null, *columns).alias(salt)
        for salt in ("high", "low")
    )
    return F.struct(*hashes)


def _uniform_hash(seed: int, copy_number: Column) -> Column:
    return F.xxhash64(F.lit(seed), copy_number.cast("long"), "_digest") / 2.0**64 + 0.5


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in: int,
    seed: int = 0,
    margin: float = 8.0,
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of the n rows in each stratum, without replacement.

    Adds n as ``stratum_rows``, and a ``sample_weight`` that sums to n. Every row, including each
    duplicate, gets a uniform score hashed from its values, and the lowest scores are selected.
    The sample therefore depends only on the data and the seed.

    Duplicates are counted by digest; only rows scoring below a threshold are fetched and sorted.
    The threshold starts ``margin`` standard deviations above the expected highest selected score,
    and is raised until every stratum has enough candidates.
    """
    quotas = materialize(
        df.groupBy(*strata)
        .agg(row_count("stratum_rows"))
        .withColumn("_quota", F.expr(f"(stratum_rows + {one_in - 1}) div {one_in}"))
    )
    hashed = df.withColumn("_digest", _row_hash(df.columns))
    digest_counts = hashed.groupBy(*strata, "_digest").agg(row_count("_copies"))
    copies = repeat_rows(digest_counts, F.col("_copies"), "_copy")
    scored = copies.withColumn("_ticket", _uniform_hash(seed, F.col("_copy")))
    scored_with_quotas = lookup(
        scored, quotas, strata, nulls_match=True, sample_from=df
    )

    while True:
        threshold = F.expr(f"(_quota + {margin}D * (sqrt(_quota) + 2)) / stratum_rows")
        candidates = materialize(
            scored_with_quotas.where(F.col("_ticket") <= threshold)
        )
        candidate_counts = candidates.groupBy(*strata).agg(row_count("_listed"))
        quotas_with_counts = join_on(quotas, candidate_counts, strata, nulls_match=True)
        if quotas_with_counts.where("coalesce(_listed, 0) < _quota").isEmpty():
            break
        margin = 4 * margin + 1
    sampled_digests = (
        ordered_groups(candidates, strata, ["_ticket", "_digest", "_copy"])
        .with_position("_place")
        .rows.where("_place <= _quota")
        .selectExpr("_digest", "stratum_rows", "stratum_rows / _quota AS sample_weight")
    )

    # A filter finds rows whose first copy is a candidate; only the few others need a digest join.
    first_copy_passes = _uniform_hash(seed, F.lit(1)) <= threshold
    first_copy_rows = lookup(hashed, quotas, strata, nulls_match=True).where(
        first_copy_passes
    )
    other_digests = materialize(
        candidates.where(~first_copy_passes).select("_digest").distinct()
    )
    other_rows = hashed.join(other_digests, "_digest", "left_semi")
    candidate_rows = (
        first_copy_rows.select(*hashed.columns).unionByName(other_rows).distinct()
    )
    return candidate_rows.join(sampled_digests, "_digest").drop("_digest")
