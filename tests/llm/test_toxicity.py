"""Test the block-max index against dense dot products, and toxicity scores on held-out data."""

import math

import numpy as np
import pytest

from starmart.llm.block_max import BlockMaxIndex
from starmart.llm.toxicity import KnnConfig, fit_toxicity
from tests.llm.support import (
    TextGenerator,
    make_documents,
    make_labels,
    make_documents_with_ids,
)

# Insults made up for the test.
INSULTS = ["grubnik", "snarfle", "dolthead", "mudwit", "gronk"]


def test_block_max_index_returns_exact_top_k():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 9, (2000, 40)) * (
        rng.random((2000, 40)) < 1 / np.arange(2, 42)
    )
    rows, terms = np.nonzero(matrix)
    row_offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
    index = BlockMaxIndex.build(
        terms, matrix[rows, terms].astype(float), row_offsets, 41
    )
    for query in matrix[:200]:
        products = matrix @ query
        expected = np.argsort(-products, kind="stable")[
            : min(7, np.count_nonzero(products))
        ]
        ids, scores = index.top(
            np.flatnonzero(query), query[query > 0].astype(float), 7
        )
        assert (ids.tolist(), scores.tolist()) == (
            expected.tolist(),
            products[expected].tolist(),
        )


def test_evidence_is_tf_idf_cosine_similarity_with_corpus_wide_idf(spark):
    docs = make_documents(
        spark, ["ugh ugh bah", "bah", "fine", "nice", "ugh bah", "ugh", "ugh"]
    )
    model = fit_toxicity(docs, make_labels(spark, [(0, 1), (1, 1), (2, 0), (3, 0)]))
    idf_ugh = 1 + math.log(8 / 5)
    idf_bah = 1 + math.log(8 / 4)
    example = np.array([(1 + math.log(2)) * idf_ugh, idf_bah])
    query = np.array([idf_ugh, idf_bah])
    query /= np.linalg.norm(query)

    assert [
        tuple(x) for x in model.score(docs.where("doc_id = 4")).first().evidence
    ] == [
        (0, 1, pytest.approx(example @ query / np.linalg.norm(example))),
        (1, 1, pytest.approx(query[1])),
    ]


def test_scores_held_out_and_edge_case_documents_correctly(spark):
    generator = TextGenerator(4)

    def make_text(is_toxic: bool) -> str:
        return " ".join(
            [generator.text(80), *generator.pick.sample(INSULTS, 2 * is_toxic)]
        )

    toxic = [n % 6 == 0 for n in range(600)]
    texts = list(map(make_text, toxic))
    # Near-duplicates of one toxic text must not make its neutral words look toxic.
    texts, toxic = [*texts, *(f"{texts[0]} {n}" for n in range(40))], toxic + [
        True
    ] * 40
    train_labels = [
        (n, int(label)) for n, label in enumerate(toxic) if not 400 <= n < 600
    ]
    labels = make_labels(
        spark, [*train_labels, train_labels[0], (401, None), (None, 1), (9999, 1)]
    )
    model = fit_toxicity(
        make_documents(spark, texts), labels, KnnConfig(examples_per_label=200)
    )

    edge_cases = [
        (-1, None),
        (-1, None),
        (None, ""),
        (-2, f"{generator.text(50_000)} GRUBNIKS, mudwits!"),
    ]
    rows = model.score(
        make_documents_with_ids(spark, [*list(enumerate(texts))[400:600], *edge_cases])
    ).collect()
    assert [row.score >= 0.5 for row in rows] == [
        *toxic[400:600],
        False,
        False,
        False,
        True,
    ]
    assert np.mean([row.score for row in rows[:200]]) == pytest.approx(1 / 6, abs=0.02)
    assert rows[-2].evidence == [] and all(
        toxic[x.example_id] for x in rows[-1].evidence
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_score_is_constant_without_both_classes(spark, labels):
    docs = make_documents(spark, ["gronk", None] if labels else [])
    model = fit_toxicity(docs, make_labels(spark, labels))
    (score,) = {
        row.score
        for row in model.score(make_documents(spark, ["gronk", "fine"])).collect()
    }
    assert (score >= 0.5) == (labels == [(0, 1)])
