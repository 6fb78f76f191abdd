"""Bloom filter pruning of a large table by join key, without shuffling it."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from starmart.operators.skew import needs_shuffle
from starmart.workspace import materialize

KEYS_PER_WORD = 8
MAX_FILTER_WORDS = 1 << 21


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key in ``keys_df`` and rows that definitely do not.

    Only the former need to be joined. Matching is null-safe. The keys are broadcast as a Bloom
    filter of at most ``MAX_FILTER_WORDS`` words, whose false positive rate rises as it saturates.
    If either side is small enough to broadcast, or no key column is hash-compatible, all rows are
    treated as possible matches. Both inputs are read more than once and should be materialized.
    """
    keys = [key for key in keys if _is_hash_compatible(df, keys_df, key)]
    if not keys or not needs_shuffle(df, keys_df):
        return df, df.limit(0)
    num_words = min(math.ceil(keys_df.count() / KEYS_PER_WORD) or 1, MAX_FILTER_WORDS)
    key_hash = F.xxhash64(*keys)
    word_idx = F.shiftrightunsigned(key_hash, 24) % num_words
    mask = _bloom_mask(key_hash)
    bloom = materialize(
        keys_df.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (word_idx == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask)
    return tuple(
        df.join(F.broadcast(bloom), may_match, how)
        for how in ("left_semi", "left_anti")
    )


def _is_hash_compatible(left: DataFrame, right: DataFrame, key: str) -> bool:
    left_type, right_type = (
        side.select(key).schema[0].dataType for side in (left, right)
    )
    is_supported = (
        isinstance(left_type, (IntegralType, DateType)) or left_type == StringType()
    )
    return is_supported and left_type == right_type


def _bloom_mask(key_hash: Column) -> Column:
    mask = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    for shift in range(0, 24, 6):
        bit_idx = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_idx))
    return mask
