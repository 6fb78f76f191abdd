"""Test quantized estimates against exact inner products, and vector search against brute force."""

import math

import numpy as np
import pytest

from starmart.llm.neighbours import OneBitIndex, Quantizer
from tests.support import bag, table


def make_vectors(spark, rows):
    rows = table(spark, "vec_id BIGINT, embedding ARRAY<FLOAT>", rows).coalesce(2)
    return rows.selectExpr("*", "'theirs' AS score", "'theirs' AS code")


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(0)
    vectors = rng.normal(1, 1, (500, 48))
    queries = rng.normal(0, 3, (60, 48))
    quantizer = Quantizer.around(vectors.mean(axis=0), least_bits=256, seed=0)
    codes, scale, error_std = quantizer.encode(vectors)
    errors = (
        quantizer.estimate(queries, quantizer.signs(codes), scale) - queries @ vectors.T
    )
    errors /= np.outer(np.linalg.norm(queries, axis=1), error_std)
    assert codes.shape == (500, 32)
    assert abs(errors.mean()) < 0.03 and (np.abs(errors) > 3).mean() < 0.005


def test_recall_against_brute_force_over_many_blocks(large):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(1500, 32)) * rng.lognormal(0, 0.3, (1500, 1))).astype(
        "f4"
    )
    matrix[1000:] = matrix[20]
    vectors_df = make_vectors(large, enumerate(matrix.tolist()))
    neighbours_df = OneBitIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 5 = 0"), 20, block_bytes=300_000
    )

    inner_products = np.einsum("ik,jk->ij", matrix.astype(float), matrix.astype(float))
    np.fill_diagonal(inner_products, -np.inf)
    expected_ids = np.argsort(-inner_products, axis=1, kind="stable")[::5, :20]
    query_ids, ranks, vec_ids, scores = np.array(
        sorted(neighbours_df.collect())
    ).T.reshape(4, 300, 20)
    assert (ranks == np.arange(1, 21)).all() and (np.diff(scores) <= 0).all()
    assert scores == pytest.approx(
        inner_products[query_ids.astype(int), vec_ids.astype(int)], rel=1e-12
    )
    assert (
        np.mean([np.isin(*pair).mean() for pair in zip(expected_ids, vec_ids)]) >= 0.99
    )
    assert vec_ids[4].tolist() == expected_ids[4].tolist()


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (1, [2.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [9.0, None],
        [9.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors_df = make_vectors(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = OneBitIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert bag(neighbours_df) == bag([(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])


def test_handles_identical_vectors_and_empty_inputs(spark):
    identical_df = make_vectors(spark, [(n, [0.1, 0.7]) for n in range(9)])
    empty_df = make_vectors(spark, [])
    index = OneBitIndex.build(identical_df)
    neighbours_df = index.search(identical_df.where("vec_id = 1"), 2)
    assert bag(neighbours_df.select("rank", "vec_id")) == bag([(1, 0), (2, 2)])
    assert (
        index.search(empty_df, 2).count()
        == OneBitIndex.build(empty_df).search(identical_df, 2).count()
        == 0
    )
