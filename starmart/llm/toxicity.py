"""Toxicity scoring with k-nearest neighbours (kNN) over exact TF-IDF cosine similarity.

Abuse is usually a few words in otherwise ordinary text, so neighbours over the full vocabulary
would only share a topic. The vocabulary is therefore limited to terms that a likelihood-ratio test
associates with the toxic label. A term is a word or a word prefix, which generalises to unseen word
forms. Document frequencies are computed over the whole corpus.

Each document's nearest labelled examples are retrieved from a block-max inverted index and combined
in a distance-weighted vote. A logistic regression fitted on the examples' leave-one-out votes
calibrates the vote into a probability. Scoring requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    find_sorted,
    to_list_array,
    find_run_offsets,
    chunk_texts,
)
from starmart.llm.bag_minhash import Bags
from starmart.llm.block_max import BlockMaxIndex
from starmart.llm.corpus import sample_by_hash, resolve_labels, select_texts
from starmart.llm.logistic import fit_logistic
from starmart.llm.words import Words
from starmart.workspace import materialize

_STEM_LENGTHS = (4, 5, 6)
_MIN_DISTANCE = 0.1
_EVIDENCE_TYPE = pa.struct(
    [("example_id", pa.int64()), ("label", pa.int32()), ("cosine", pa.float64())]
)
_VOTE_SCHEMA = (
    "vote double, evidence array<struct<example_id: long, label: int, cosine: double>>"
)


@dataclass(frozen=True)
class KnnConfig:
    """Sampling, feature selection and voting settings for the kNN classifier.

    Attributes:
        neighbours: Number of nearest examples that vote on a document.
        examples_per_label: Maximum number of training examples sampled per label.
        least_lift: Minimum ratio of a term's rate in toxic examples to its rate in clean ones.
        least_evidence: Minimum G statistic for a term; 15 corresponds to a p-value of 0.0001.
        fallback_terms: Number of top-ranked terms to use if no term is significant.
        most_terms: Maximum vocabulary size.
    """

    neighbours: int = 10
    examples_per_label: int = 10_000
    least_lift: float = 8.0
    least_evidence: float = 15.0
    fallback_terms: int = 16
    most_terms: int = 4_096


def _hash_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and stem, and the index of the text containing it."""
    words = Words(texts)
    stem_word_indices, stem_hashes = zip(*map(words.stems, _STEM_LENGTHS))
    hashes = np.concatenate([words.hashes, *stem_hashes]).view(np.int64)
    return hashes, np.append(
        words.owners, words.owners[np.concatenate(stem_word_indices)]
    )


def _count_terms(texts: pa.Array, vocabulary: np.ndarray) -> pa.StructArray:
    # Prefilter on the low 16 hash bits to skip the vocabulary lookup for nearly all words.
    may_be_term = np.bincount(vocabulary & 0xFFFF, minlength=1 << 16) > 0

    def count_chunk(chunk: list[str]) -> pa.Array:
        hashes, text_indices = _hash_terms(chunk)
        candidates = np.flatnonzero(may_be_term[hashes & 0xFFFF])
        found, terms = find_sorted(vocabulary, hashes[candidates])
        packed_keys, counts = np.unique(
            text_indices[candidates[found]] << 32 | terms, return_counts=True
        )
        offsets = np.searchsorted(packed_keys >> 32, np.arange(len(chunk) + 1))
        columns = [
            to_list_array(values, offsets)
            for values in (packed_keys & 0xFFFFFFFF, counts)
        ]
        return pa.StructArray.from_arrays(columns, ["terms", "counts"])

    return pa.concat_arrays([count_chunk(chunk) for chunk in chunk_texts(texts)])


def term_counts(text: Column, vocabulary: np.ndarray) -> Column:
    """Return the ``terms`` in ``text`` (indices into sorted ``vocabulary``) and their ``counts``."""

    @F.arrow_udf("struct<terms: array<long>, counts: array<long>>")
    def count_terms(texts: pa.Array) -> pa.Array:
        return _count_terms(texts, vocabulary)

    return count_terms(text)


def compute_tfidf_vectors(
    term_frequencies: pa.StructArray, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return term indices, L2-normalised ``(1 + log count) * idf`` weights and row offsets."""
    terms, counts = (
        column.flatten().to_numpy() for column in term_frequencies.flatten()
    )
    text_indices = term_frequencies.field("terms").value_parent_indices().to_numpy()
    weights = (1 + np.log(counts)) * idf[terms]
    weights /= np.sqrt(np.bincount(text_indices, weights**2))[text_indices]
    return (
        terms,
        weights,
        np.searchsorted(text_indices, np.arange(len(term_frequencies) + 1)),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A kNN model: TF-IDF vocabulary, broadcast examples (ids, labels, index) and calibration."""

    vocabulary: np.ndarray
    idf: np.ndarray
    examples: Broadcast
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def poll(self, text: Column, without_id: Column) -> Column:
        """Return the weighted fraction of toxic votes for ``text`` and the neighbours that voted.

        If fewer than k examples share a term with the text, the missing neighbours count as clean
        at distance 1.
        """

        @F.arrow_udf(_VOTE_SCHEMA)
        def compute_votes(texts: pa.Array, excluded_ids: pa.Array) -> pa.Array:
            ids, labels, *postings = self.examples.value
            index = BlockMaxIndex(*postings)
            k = self.neighbours
            terms, weights, offsets = compute_tfidf_vectors(
                _count_terms(texts, self.vocabulary), self.idf
            )
            votes = np.zeros(len(texts))
            evidence = [[]] * len(texts)
            for row in np.flatnonzero(np.diff(offsets)).tolist():
                row_slice = slice(*offsets[row : row + 2])
                nearest, cosines = index.top(
                    terms[row_slice], weights[row_slice], k + 1
                )
                top_k = np.flatnonzero(ids[nearest] != excluded_ids[row].as_py())[:k]
                nearest, cosines = nearest[top_k], cosines[top_k]
                vote_weights = 1 / (
                    _MIN_DISTANCE + 1 - np.append(cosines, np.zeros(k - len(cosines)))
                )
                votes[row] = (
                    vote_weights[: len(nearest)] @ labels[nearest] / vote_weights.sum()
                )
                evidence[row] = list(zip(ids[nearest], labels[nearest], cosines))
            columns = [pa.array(votes), pa.array(evidence, pa.list_(_EVIDENCE_TYPE))]
            return pa.StructArray.from_arrays(columns, ["vote", "evidence"])

        return compute_votes(text, without_id.cast("long"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the toxicity probability ``score`` and ``evidence`` for every row.

        The evidence lists the nearest examples (``example_id``, ``label``, ``cosine``), with ties
        broken by the smaller id. A text with no vocabulary terms, such as a null or empty one, gets
        no evidence and the minimum score.
        """
        knn_result = self.poll(F.col("text"), without_id=F.lit(None))
        doc_votes = select_texts(docs).select("doc_id", knn_result.alias("poll"))
        score = 1 / (1 + F.exp(-self.slope * F.col("poll.vote") - self.intercept))
        return doc_votes.select("doc_id", score.alias("score"), "poll.evidence")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every rare word they share appear significant."""
    num_bands = 12

    @F.arrow_udf("array<long>")
    def compute_lsh_buckets(texts: pa.Array) -> pa.Array:
        keys = [
            Bags.of_shingles(chunk, 5).band_keys(num_bands, rows=4)
            for chunk in chunk_texts(texts)
        ]
        return pa.array(list(np.concatenate(keys)))

    doc_buckets = examples.select(
        "doc_id", "label", F.explode(compute_lsh_buckets("text")).alias("bucket")
    )
    bucket_min_ids = doc_buckets.groupBy("label", "bucket").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = (
        bucket_min_ids.groupBy("doc_id").count().where(F.col("count") == num_bands)
    )
    return examples.join(F.broadcast(canonical_ids), "doc_id", "left_semi")


def _rank_toxic_terms(
    examples: DataFrame, config: KnnConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return toxic term hashes by descending G statistic, and a mask of the significant ones."""

    def count_docs_per_term(batches):
        for batch in batches:
            labels, row_offset = batch["label"].to_numpy(), 0
            for chunk in chunk_texts(batch["text"], 1 << 21):
                hashes, text_indices = _hash_terms(chunk)
                order = np.lexsort((text_indices, hashes))
                postings = order[
                    find_run_offsets(hashes[order], text_indices[order])[:-1]
                ]
                run_offsets = find_run_offsets(hashes[postings])
                toxic_counts = np.add.reduceat(
                    labels[row_offset + text_indices[postings]],
                    run_offsets[:-1],
                    dtype=np.int64,
                )
                columns = [
                    hashes[postings[run_offsets[:-1]]],
                    np.diff(run_offsets) - toxic_counts,
                    toxic_counts,
                ]
                yield pa.record_batch(columns, ["term", "clean", "toxic"])
                row_offset += len(chunk)

    def weighted_entropy(*counts: Column) -> Column:
        """Return the entropy of ``counts`` multiplied by their total."""
        return sum(
            F.when(n > 0, n * F.log(sum(counts) / n)).otherwise(0.0) for n in counts
        )

    clean, toxic = F.col("clean"), F.col("toxic")
    total_clean, total_toxic = map(
        F.lit, _count_labels(examples).astype(float).tolist()
    )
    conditional_entropy = weighted_entropy(clean, toxic) + weighted_entropy(
        total_clean - clean, total_toxic - toxic
    )
    top_terms = (
        examples.mapInArrow(count_docs_per_term, "term long, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum(clean).alias("clean"), F.sum(toxic).alias("toxic"))
        .where(
            toxic * total_clean
            >= config.least_lift * clean * F.greatest(total_toxic, F.lit(1))
        )
        .select(
            "term",
            toxic,
            (
                2 * (weighted_entropy(total_clean, total_toxic) - conditional_entropy)
            ).alias("evidence"),
        )
        .orderBy(F.desc("evidence"), "term")
        .limit(config.most_terms)
        .toArrow()
    )
    terms, toxic_doc_counts, g_statistics = (
        column.to_numpy() for column in top_terms.columns
    )
    return terms, (g_statistics >= config.least_evidence) & (toxic_doc_counts > 1)


def _select_terms(examples: DataFrame, config: KnnConfig) -> np.ndarray:
    """Select the vocabulary and return it as sorted term hashes.

    A second pass over the toxic examples that contain no first-pass terms picks up terms for rarer
    kinds of abuse and underrepresented languages.
    """
    terms, is_significant = _rank_toxic_terms(examples, config)
    initial_terms = np.sort(
        terms[is_significant]
        if is_significant.any()
        else terms[: config.fallback_terms]
    )
    has_no_terms = F.size(term_counts(F.col("text"), initial_terms)["terms"]) == 0
    terms, is_significant = _rank_toxic_terms(
        examples.where((F.col("label") == 0) | has_no_terms), config
    )
    return np.union1d(
        initial_terms, terms[is_significant][: config.most_terms - len(initial_terms)]
    )


def _inverse_document_frequencies(
    texts: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    terms = texts.select(
        F.explode(term_counts(F.col("text"), vocabulary)["terms"]).alias("term")
    )
    doc_counts = terms.groupBy("term").count().toArrow()
    doc_frequencies = np.bincount(
        doc_counts["term"].to_numpy(), doc_counts["count"].to_numpy(), len(vocabulary)
    )
    return 1 + np.log((1 + texts.count()) / (1 + doc_frequencies))


def _count_labels(labels: DataFrame) -> np.ndarray:
    return np.array(
        labels.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )


def _calibrate_model(
    model: ToxicityModel, examples: DataFrame, corpus_counts: np.ndarray
) -> ToxicityModel:
    """Fit a logistic calibration on leave-one-out votes, corrected to the corpus class prior."""
    vote = model.poll(F.col("text"), F.col("doc_id"))["vote"]
    votes, labels = (
        x.to_numpy() for x in examples.select(vote, "label").toArrow().columns
    )
    sample_counts = np.bincount(labels, minlength=2)
    if not sample_counts.all():
        return replace(
            model,
            intercept=float(np.log((corpus_counts[1] + 0.5) / (corpus_counts[0] + 1))),
        )
    signed_features = (
        np.column_stack([votes, np.ones(len(votes))]) * (2 * labels - 1)[:, None]
    )
    slope, intercept = fit_logistic(
        signed_features[np.lexsort(signed_features.T)], ridge=0.01
    )
    prior_correction = np.diff(np.log(corpus_counts / sample_counts))[0]
    return replace(
        model,
        slope=max(float(slope), 0.0),
        intercept=float(intercept + prior_correction),
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> ToxicityModel:
    """Fit a kNN model on the documents listed in ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Null labels and labels for unknown documents are ignored. Rows with the same id are deduplicated
    by keeping the lexicographically greatest text. If either class is missing, every text gets the
    same score, which is below 0.5 if no document is labelled toxic.
    """
    texts, labels = select_texts(docs), materialize(resolve_labels(docs, labels))
    clean_sample, toxic_sample = (
        sample_by_hash(labels.where(f"label = {x}"), config.examples_per_label)
        for x in (0, 1)
    )
    sampled_docs = texts.join(F.broadcast(clean_sample.union(toxic_sample)), "doc_id")
    sampled_docs = materialize(
        sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    examples = materialize(_deduplicate_examples(sampled_docs))

    vocabulary = _select_terms(examples, config)
    idf = _inverse_document_frequencies(texts, vocabulary)
    example_terms = examples.select(
        "doc_id", "label", term_counts(F.col("text"), vocabulary)
    ).toArrow()
    ids, example_labels, counts = (
        column.combine_chunks() for column in example_terms.sort_by("doc_id").columns
    )
    index = BlockMaxIndex.build(*compute_tfidf_vectors(counts, idf), len(vocabulary))
    broadcast_examples = docs.sparkSession.sparkContext.broadcast(
        (ids.to_numpy(), example_labels.to_numpy(), *index)
    )
    model = ToxicityModel(vocabulary, idf, broadcast_examples, config.neighbours)
    return _calibrate_model(model, examples, _count_labels(labels))
