"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a weighted sum of its text features, and one document is preferred to
another with probability ``sigmoid(difference of strengths)``. The weights minimise the logistic
loss on the feature differences of preference pairs. Strengths only define an ordering, so the
filtering threshold is a quantile of the strengths across the whole corpus.

Scoring does not shuffle text. Null text is scored as an empty string. Every input row is scored,
including duplicates and rows with a null id.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    matrix_to_list_array,
    offsets_to_row_indices,
    find_run_offsets,
    chunk_texts,
)
from starmart.llm.corpus import (
    sample_by_hash,
    resolve_labels,
    select_texts,
    clean_text_column,
)
from starmart.llm.logistic import fit_logistic
from starmart.llm.words import Words, translate
from starmart.workspace import materialize

_CHARACTER_KINDS = (
    "letter",
    "capital",
    "digit",
    "space",
    "line end",
    "stop",
    "mark",
    "symbol",
)
_KNOT_QUANTILES = (0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0)
_BINS_PER_UNIT = 256


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        kind = "line end" if character == "\n" else "space"
    elif category[0] in "LM":
        kind = "capital" if category == "Lu" else "letter"
    elif category[0] == "P":
        kind = "stop" if character in ".," else "mark"
    else:
        kind = "digit" if category[0] == "N" else "symbol"
    return _CHARACTER_KINDS.index(kind)


def _repetition_features(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return each text's fraction of duplicate items and the probability that two items match."""
    text_indices = offsets_to_row_indices(offsets)
    sizes = np.maximum(np.diff(offsets), 1)
    run_offsets = find_run_offsets(
        np.sort(
            text_indices.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20)
        )
    )
    counts = np.diff(run_offsets)
    text_indices = text_indices[run_offsets[:-1]]
    return [
        np.bincount(text_indices, counts - 1, len(sizes)) / sizes,
        np.bincount(text_indices, counts * (counts - 1), len(sizes)) / sizes**2,
    ]


def extract_text_features(texts: Sequence[str]) -> np.ndarray:
    """Return one row of character-class, word-length and repetition features per text."""
    words = Words(texts)
    num_kinds = len(_CHARACTER_KINDS)
    flat_indices = offsets_to_row_indices(words.text_bounds) * num_kinds + translate(
        words.codes, _classify_character
    )
    kind_counts = np.bincount(flat_indices, minlength=len(texts) * num_kinds).reshape(
        -1, num_kinds
    )
    word_counts = np.diff(words.bounds)
    word_lengths = words.ends - words.starts
    repeats_previous = np.ones(len(word_lengths))
    repeats_previous[find_run_offsets(words.hashes, words.owners)[:-1]] = 0
    means = [
        np.bincount(words.owners, values, len(texts)) / np.maximum(word_counts, 1)
        for values in (
            word_lengths,
            word_lengths <= 3,
            word_lengths >= 15,
            repeats_previous,
        )
    ]
    return np.column_stack(
        [
            kind_counts / kind_counts.sum(axis=1, keepdims=True),
            np.log1p(word_counts),
            *means,
            *_repetition_features(words.hashes, words.bounds),
            *_repetition_features(*words.shingles(3)),
        ]
    )


def _encode_piecewise_linear(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode features as 0-to-1 ramps between knots, so the model can penalise both extremes."""
    scaled = (features[:, None, :] - knots[:-1]) / np.maximum(
        np.diff(knots, axis=0), 1e-2
    )
    return np.clip(scaled, 0, 1).reshape(len(features), -1)


def _extract_batch_features(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [extract_text_features(chunk) for chunk in chunk_texts(texts)]
    )


@dataclass(frozen=True)
class Ranker:
    """A Bradley-Terry model. If it has no weights, every document has strength 0."""

    knots: np.ndarray | None = None
    weights: np.ndarray | None = None

    def strength(self, text: Column) -> Column:
        """Return the strength of ``text``. Strength differences are preference log-odds."""
        if self.weights is None:
            return F.lit(0.0)

        @F.arrow_udf("double")
        def compute_strength(texts: pa.Array) -> pa.Array:
            return pa.array(
                (
                    _encode_piecewise_linear(_extract_batch_features(texts), self.knots)
                    * self.weights
                ).sum(axis=1)
            )

        return compute_strength(text)


def preferences_from_labels(
    labels: DataFrame, max_per_label: int, min_comparisons: int = 4
) -> DataFrame:
    """Build ``(winner_id, loser_id)`` pairs that prefer a document labelled 1 to one labelled 0.

    Samples at most ``max_per_label`` documents per label, each of which appears in at least
    ``min_comparisons`` pairs.
    """
    winner_ids, loser_ids = (
        sample_by_hash(labels.where(F.col("label") == label), max_per_label)
        .toArrow()["doc_id"]
        .to_numpy()
        for label in (1, 0)
    )
    num_pairs = (
        min_comparisons * max(len(winner_ids), len(loser_ids))
        if len(winner_ids) and len(loser_ids)
        else 0
    )
    pairs = {
        "winner_id": np.resize(winner_ids, num_pairs),
        "loser_id": np.random.default_rng(0).permutation(
            np.resize(loser_ids, num_pairs)
        ),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 20_000, ridge: float = 1.0
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` ``(winner_id, loser_id)`` rows, ignoring unknown ids."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(_extract_batch_features(texts))

    sampled_pairs = sample_by_hash(
        preferences.select("winner_id", "loser_id").dropna(), max_pairs
    ).toArrow()
    pairs = np.column_stack(
        [column.to_numpy() for column in sampled_pairs.columns]
    ).astype(np.int64)
    sampled_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pairs)})
    )
    doc_features = (
        select_texts(docs)
        .join(F.broadcast(sampled_ids), "doc_id")
        .select("doc_id", extract_features("text").alias("features"))
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids = doc_features["doc_id"].to_numpy()
    winner_rows, loser_rows = np.searchsorted(
        doc_ids, pairs[np.isin(pairs, doc_ids).all(axis=1)]
    ).T
    if not len(winner_rows):
        return Ranker()
    feature_matrix = np.stack(doc_features["features"].to_numpy())
    knots = np.quantile(feature_matrix, _KNOT_QUANTILES, axis=0)
    encoded = _encode_piecewise_linear(feature_matrix, knots)
    return Ranker(
        knots, fit_logistic(encoded[winner_rows] - encoded[loser_rows], ridge)
    )


def quantile_threshold(
    strengths: DataFrame, labels: DataFrame, reject_fraction: float | None
) -> tuple[float, float]:
    """Return a quantile of the strengths and the fraction of documents below it.

    If ``reject_fraction`` is None, picks the quantile that misclassifies the fewest labelled
    documents, so a clean corpus does not lose a fixed fraction. Strengths in the same 1/256-wide
    bin count as tied, and ties are kept. The weights bound the range of strengths, and therefore
    the size of the histogram collected to the driver.
    """
    histogram = (
        strengths.join(labels, "doc_id", "left")
        .groupBy(F.floor(F.col("strength") * _BINS_PER_UNIT))
        .agg(
            F.count("*"),
            F.count_if(F.col("label") == 1),
            F.count_if(F.col("label") == 0),
        )
        .collect()
    )
    if not histogram:
        return 0.0, 0.0
    edges, *counts = np.array(sorted(histogram)).T
    total_below, positives_below, negatives_below = (
        np.cumsum(count) - count for count in counts
    )
    fractions_below = total_below / counts[0].sum()
    if reject_fraction is not None:
        edge = edges[
            np.searchsorted(fractions_below, reject_fraction, side="right") - 1
        ]
    else:
        net_errors = positives_below - negatives_below
        best_bins = np.flatnonzero(net_errors == net_errors.min())
        best_bins = best_bins[
            : find_run_offsets(best_bins - np.arange(len(best_bins)))[1]
        ]
        edge = (
            (edges[best_bins[0] - 1] + 1 + edges[best_bins[-1]]) // 2
            if best_bins[0]
            else edges[0]
        )
    return float(edge / _BINS_PER_UNIT), float(
        fractions_below[np.searchsorted(edges, edge)]
    )


@dataclass(frozen=True)
class QualityRanking:
    """The result of ranking a corpus: the ranker, each row's ``strength`` and the threshold."""

    ranker: Ranker
    strengths: DataFrame
    threshold: float
    rejected_share: float

    def scores(self, score_at_threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``strength``, ``keep`` and a 0-1 ``score`` increasing in strength."""
        margin = F.col("strength") - self.threshold
        score = score_at_threshold / (1 + (1 - score_at_threshold) * F.expm1(-margin))
        return self.strengths.withColumns(
            {"keep": margin >= 0, "score": F.least(score, F.lit(1))}
        )

    def kept(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows at or above the threshold, preserving all columns."""
        return docs.where(self.ranker.strength(clean_text_column()) >= self.threshold)


def rank_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    examples_per_label: int = 5_000,
) -> QualityRanking:
    """Rank ``docs`` using preferences derived from ``labels`` (``doc_id``, ``label``; 1 is good).

    The weights are fitted on at most ``examples_per_label`` documents per label; the threshold is
    computed from all documents and labels. Null labels are ignored. If either class is missing,
    all documents tie and are kept.
    """
    if reject_fraction is not None and not 0 <= reject_fraction <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    labels = materialize(resolve_labels(docs, labels))
    preferences = preferences_from_labels(labels, examples_per_label)
    ranker = fit_ranker(docs, preferences, max_pairs=4 * examples_per_label)
    strength = ranker.strength(F.col("text")).alias("strength")
    strengths = materialize(select_texts(docs).select("doc_id", strength))
    return QualityRanking(
        ranker, strengths, *quantile_threshold(strengths, labels, reject_fraction)
    )
