"""Test the baseline against its formula, and that the mixer is normalized and generalizes."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from starmart.llm.context_counts import Lexicon, WordPredictors
from starmart.llm.context_mixing import Mixer, PaddedWords, quantize_counts
from starmart.llm.language_model import (
    _EXAMPLE_DTYPE,
    CorpusCounts,
    Tokens,
    fit_language_model,
)
from tests.llm.support import TextGenerator, make_documents, make_documents_with_ids

TEXT_GENERATOR = TextGenerator(8, size=400)
URLS = [f"https://example.org/{number * 7919 % 10_000}" for number in range(400)]
TRAINING_TEXTS = [
    *(f"{TEXT_GENERATOR.text(300)} thank you kindly" for _ in range(150)),
    None,
    "É é\x0bX\xa0y",
]
TRAINING_TEXTS += [" ".join(URLS)]
RANGE_CUTS, BROADCAST_CUTS = 2000, 1000


def reference_tokenize(text: str | None) -> list[bytes | None]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents(spark, TRAINING_TEXTS)
    return fit_language_model(
        docs_df, broadcast_cuts=BROADCAST_CUTS, range_cuts=RANGE_CUTS
    )


@pytest.fixture(scope="module")
def lexicon(model) -> Lexicon:
    return Lexicon(model.counts.vocabulary.toArrow())


@pytest.fixture(scope="module")
def undivided(model, lexicon) -> WordPredictors:
    """Predictors built from the full, unpartitioned vocabulary."""
    exact_counts = lexicon.counted(*lexicon.cuts())
    return WordPredictors(model.counts.table.value, model.counts.ranges, exact_counts)


def compute_bit_costs(
    predictors: WordPredictors, mixer: Mixer, *texts: str
) -> np.ndarray:
    tokens = Tokens.of_texts(pa.array(texts))
    padded_words = PaddedWords(tokens.words)
    spelling_costs = predictors.spelling_costs(mixer, padded_words)[tokens.numbers]
    return tokens.totals(
        spelling_costs + predictors.link_costs(mixer, padded_words, tokens.links)
    )


def test_counts_and_scores_match_reference_on_edge_cases(spark, model, undivided):
    texts = [None, "", " \t\r\n", "\n É  x\xa0Y\x0c", "\x00 \x1c"]
    texts += [
        "z" * 70_000,
        TEXT_GENERATOR.text(40_000),
        " ".join(f"{x} {x}7" for x in URLS),
    ]
    rows = [*enumerate(texts), (None, "thank you"), (3, texts[3])]
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    scored_rows = model.score(
        make_documents_with_ids(spark, rows), party_bytes=10_000
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        text = dict(rows)[row.doc_id]
        frequencies = [counts[token] for token in reference_tokenize(text)]
        assert row[1:4] == (
            len(frequencies),
            np.count_nonzero(frequencies),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in frequencies)
        )
        (expected_bits,) = compute_bit_costs(undivided, model.mixer, text or "")
        assert row.score == pytest.approx(-math.log10(2) * expected_bits)


@pytest.mark.parametrize(
    "word", ["thank", "thanks", "é", URLS[7], TEXT_GENERATOR.vocabulary[99]]
)
def test_whole_word_context_counts_are_exact(undivided, word):
    def to_bit_string(word_bytes: bytes) -> str:
        return "".join(f"{byte:08b}" for byte in word_bytes + b" ")

    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)[:-1]
    )
    counts = {to_bit_string(token): count for token, count in counts.items()}
    word_bits = to_bit_string(word.encode())

    def count_next_bit(bit: str) -> list[int]:
        prefixes = (word_bits[:end] + bit for end in range(8, len(word_bits)))
        return [
            sum(n for bits, n in counts.items() if bits.startswith(x)) for x in prefixes
        ]

    padded_words = PaddedWords(pa.array([word]))
    states = undivided.exact.states(padded_words.keys(padded_words.inner_cuts()))
    assert (
        states.ravel().tolist()
        == quantize_counts(count_next_bit("0"), count_next_bit("1")).tolist()
    )


def test_range_and_broadcast_sizes_are_bounded_under_prefix_skew(model, lexicon):
    range_ids = lexicon.rows["range"].to_numpy()
    prefix_counts = np.bincount(lexicon.cuts()[0].words)
    assert np.bincount(range_ids, prefix_counts).max() < 2 * RANGE_CUTS
    assert len(set(model.counts.ranges.of(pa.array(URLS)))) > 3
    is_common = pc.is_in(lexicon.rows["word"], model.common.value[0]["word"]).to_numpy()
    assert BROADCAST_CUTS / 2 < prefix_counts[is_common].sum() <= BROADCAST_CUTS


def test_next_byte_probabilities_sum_to_one(model, undivided):
    padded_words = PaddedWords(pa.array(["thank", "unheard"]))
    for word_id in (1, 0):
        probs = 2 ** -undivided.link_costs(
            model.mixer, padded_words, word_id << 8 | np.arange(256)
        )
        assert probs.sum() == pytest.approx(1, abs=1e-4)
    assert probs[ord("y")] > 0.9


def test_trained_mixer_generalizes_and_penalizes_scrambled_text(model, undivided):
    test_text = TEXT_GENERATOR.text(2000)
    forward_bits, reversed_bits = compute_bit_costs(
        undivided, model.mixer, test_text, test_text[::-1]
    )
    assert forward_bits < 0.95 * compute_bit_costs(undivided, Mixer(), test_text)[0]
    assert forward_bits / len(test_text) < 2 and reversed_bits > 3 * forward_bits
    ordered_bits, shuffled_bits = compute_bit_costs(
        undivided, model.mixer, "thank you kindly", "kindly you thank"
    )
    assert ordered_bits + 10 < shuffled_bits


def test_untrained_model_costs_eight_bits_per_byte(spark):
    untrained_model = fit_language_model(make_documents(spark, []))
    row = untrained_model.score(make_documents(spark, ["ab c"])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert (row.total_bits, row.bits_per_byte) == pytest.approx((48, 8))
    assert untrained_model.score(make_documents(spark, [])).count() == 0


def test_model_trained_on_empty_texts_predicts_end_token(spark):
    docs_df = make_documents(spark, [None, "", " "])
    for row in fit_language_model(docs_df).score(docs_df).collect():
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            1,
            1,
            3,
        ) and row.total_bits < 4


def test_scoring_evaluates_vocabulary_udf_once(spark):
    docs_df = make_documents(spark, ["one two", "two three"])
    plan = (
        fit_language_model(docs_df)
        .score(docs_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1


def test_mixer_trains_on_every_byte_with_small_batches(spark, monkeypatch, undivided):
    bytes_per_batch = Counter()
    original_train = CorpusCounts.taught

    def train_spy(counts, batches_df):
        for row in batches_df.collect():
            bytes_per_batch[row.lesson] += np.frombuffer(row.exercises, _EXAMPLE_DTYPE)[
                "count"
            ].sum(dtype=float)
        return original_train(counts, batches_df)

    monkeypatch.setattr(CorpusCounts, "taught", train_spy)
    model = fit_language_model(
        make_documents(spark, TRAINING_TEXTS), mixer_bytes=4000, range_cuts=RANGE_CUTS
    )
    total_bytes = sum(
        len(token or b"") + 1
        for text in TRAINING_TEXTS
        for token in reference_tokenize(text)
    )
    assert len(bytes_per_batch) > 1 and bytes_per_batch.total() == pytest.approx(
        total_bytes
    )
    text = TextGenerator(8, size=400).text(2000)
    assert compute_bit_costs(undivided, model.mixer, text) < compute_bit_costs(
        undivided, Mixer(), text
    )
