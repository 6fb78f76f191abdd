"""Tests that pre-join key filters select candidate matches without losing rows."""

from starmart.operators.key_filters import split_by_keys
from starmart.workspace import materialize
from tests.support import bag


def test_key_filter_has_no_false_negatives_and_few_false_positives(large):
    df = materialize(
        large.range(4000).selectExpr("nullif(id div 2, 0) AS a", "'x' AS b")
    )
    keys_df = df.where("a IS NULL OR a % 10 = 0")
    candidates, unmatched = map(bag, split_by_keys(df, keys_df, ["a", "b"]))
    assert candidates + unmatched == bag(df)
    assert bag(keys_df) <= candidates and candidates.total() < 800


def test_hash_filter_is_skipped_when_key_types_differ(large):
    df = materialize(large.range(100))
    candidates_df, unmatched_df = split_by_keys(
        df, df.selectExpr("int(id) AS id"), ["id"]
    )
    assert (candidates_df.count(), unmatched_df.count()) == (100, 0)
