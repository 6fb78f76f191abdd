"""Test quality ranking on held-out documents, and threshold selection."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.logistic import fit_logistic, sigmoid
from starmart.llm.quality import fit_ranker, quantile_threshold, rank_quality
from tests.llm.support import (
    TextGenerator,
    make_documents,
    make_labels,
    make_documents_with_ids,
)
from tests.support import bag, table

# Synthetic corruptions that turn a clean text into a low-quality one.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda x: x.replace(" ", " ## "),
    lambda x: (x.split()[0] + " ") * 80,
]


def test_logistic_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    diffs = rng.normal(size=(20_000, 3))
    signs = np.where(rng.random(20_000) < sigmoid(diffs @ true_weights), 1, -1)
    assert fit_logistic(diffs * signs[:, None], ridge=1) == pytest.approx(
        true_weights, abs=0.08
    )


def test_rejects_corrupted_and_keeps_clean_held_out_documents(spark):
    generator = TextGenerator(9)
    is_clean = [n % 5 > 0 for n in range(400)]
    texts = [generator.text(generator.pick.randrange(30, 300)) for _ in is_clean]
    texts = [
        text if is_clean[n] else TEXT_CORRUPTIONS[n % 3](text)
        for n, text in enumerate(texts)
    ]
    edge_cases = [
        (400, generator.text(50_000)),
        (401, None),
        (402, ""),
        (None, texts[1]),
        (1, texts[1]),
    ]
    docs = make_documents_with_ids(spark, [*enumerate(texts), *edge_cases])
    labels = make_labels(
        spark, [*((n, int(is_clean[n])) for n in range(200)), (300, None), (None, 0)]
    )

    ranking = rank_quality(docs, labels, examples_per_label=100)
    rows = ranking.scores(score_at_threshold=0.3).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == 405 and all(
        0 <= x.score <= 1 and x.keep == (x.score >= 0.3) for x in rows
    )
    assert [by_id[n].keep for n in range(200, 401)] == [*is_clean[200:], True]
    assert by_id[401][1:] == by_id[402][1:] and by_id[None][1:] == by_id[1][1:]
    assert ranking.rejected_share == sum(not row.keep for row in rows) / 405
    assert ranking.kept(docs).columns == docs.columns
    assert bag(ranking.kept(docs).select("doc_id")) == bag(
        row[:1] for row in rows if row.keep
    )


def test_ranker_learns_order_from_pairwise_preferences(spark):
    docs = make_documents(spark, ["plain words " * 9 + "$" * 4 * n for n in range(8)])
    pairs = [*((n, n + 1) for n in range(7)), (0, 99), (None, 1)]
    ranker = fit_ranker(docs, table(spark, "winner_id BIGINT, loser_id BIGINT", pairs))
    strengths = [x for (x,) in docs.select(ranker.strength(F.col("text"))).collect()]
    assert (np.diff(strengths) < 0).all()


def test_quantile_threshold_uses_all_rows_and_keeps_ties(spark):
    values = [0.0, 1.0, 2.0, 2.0, 2.0, 5.0, 6.0, 7.0, 8.0, 9.0]
    strengths = table(spark, "doc_id BIGINT, strength DOUBLE", enumerate(values))
    results = [
        quantile_threshold(strengths, make_labels(spark, []), share)
        for share in (0, 0.4, 0.5)
    ]
    assert results == [(0, 0), (2, 0.2), (5, 0.5)]


@pytest.mark.parametrize("texts", [[], ["one", None]])
def test_keeps_all_documents_when_there_are_no_preferences(spark, texts):
    docs = make_documents(spark, texts)
    ranking = rank_quality(docs, make_labels(spark, [(0, 0)]))
    assert (
        ranking.kept(docs).count()
        == ranking.scores().where("keep").count()
        == len(texts)
    )
